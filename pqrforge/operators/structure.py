"""Coordinate files (PDB): latest deliveries, atom records and residue logic.

Input is ``pdb_lines`` (structure_id, line_no, line, received_at): every
delivery of every file, one row per line, in any order and possibly with
repeated rows.  A delivery is (structure_id, received_at); the current file of
a structure is its delivery with the greatest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrforge.functions.text import double_of, long_of, ltrim_ws, null_if_empty, to_long, trim_ws, utc_timestamp
from pqrforge.operators.scans import chunk_of, line_sequence, sequence_number

CORE = "COR"
LIGAND = "APT"
#: Protonation state of a ligand residue by its atom count.
LIGAND_STATES = {13: "protonated", 12: "unprotonated"}
#: Chain identifier of each residue kind the conversion keeps.
CHAINS = {CORE: "A", LIGAND: "B"}
#: Accepted lengths of an ATOM line, without its newline.
ATOM_LINE_WIDTHS = (78, 80)

ATOM_COLUMNS = ["structure_id", "atom_idx", "records", "atom_id", "atom_name", "residue_name",
                "residue_number", "x", "y", "z", "occupancy", "temperature", "atom_symbol"]


# --------------------------------------------------------------------------
# Deliveries
# --------------------------------------------------------------------------

def _chunked_rows(pdb_lines: DataFrame, as_of: str | None) -> DataFrame:
    """All rows (at or before ``as_of``) with their line chunk and whether they are atom records."""
    lines = pdb_lines
    if as_of is not None:
        lines = lines.filter(F.col("received_at") <= utc_timestamp(as_of))
    return lines.select("structure_id", "received_at", "line_no", "line", chunk_of("line_no").alias("_chunk"),
                        is_atom_record(F.col("line")).alias("_atom"))


def _latest_chunks(rows: DataFrame) -> DataFrame:
    """(structure_id, _chunk, _latest): the chunks of each structure's latest delivery, from ``_chunked_rows``."""
    whole = Window.partitionBy("structure_id")
    return rows.select("structure_id", "_chunk", "received_at").distinct() \
        .withColumn("_latest", F.max("received_at").over(whole)) \
        .filter(F.col("received_at") == F.col("_latest")).drop("received_at")


def _atoms_before(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``latest`` with ``_carry``, the atom lines in the file's preceding chunks.

    Only files of several chunks are counted.  They have a line number of at least a
    chunk's size, so their list is short and the rows need not be shuffled to find them.
    """
    long = latest.filter("_chunk > 0").select("structure_id", "_latest").distinct()
    counts = rows.filter("_atom").join(F.broadcast(long), "structure_id").filter(F.col("received_at") == F.col("_latest")) \
        .groupBy("structure_id", "_chunk").agg(F.countDistinct("line_no").alias("_n"))
    before = Window.partitionBy("structure_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return latest.join(counts, ["structure_id", "_chunk"], "left") \
        .withColumn("_carry", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def _keep_first_copy(df: DataFrame) -> Column:
    """True on the first row of each line_no within its chunk (copies follow it)."""
    previous = F.lag("line_no").over(Window.partitionBy("structure_id", "_chunk").orderBy("line_no"))
    return previous.isNull() | (previous != F.col("line_no"))


def current_atom_lines(pdb_lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Atom-record lines of each structure's current file, numbered by ``atom_idx``.

    The text is shuffled once, by (structure_id, line chunk).  A pass without it
    lists the chunks of each delivery; a window over that small table finds each
    structure's latest one, and files of several chunks get the counts of the
    preceding ones.  Joined to the rows, it keeps only the latest
    delivery's, and a window per chunk, which needs no further shuffle, numbers
    them while dropping repeated rows.
    """
    rows = _chunked_rows(pdb_lines, as_of)
    carry = _atoms_before(rows, _latest_chunks(rows)).select(
        F.col("structure_id").alias("_s"), F.col("_chunk").alias("_c"), "_latest", "_carry")
    joined = rows.filter("_atom").join(carry, (rows["structure_id"] == carry["_s"]) & (rows["_chunk"] == carry["_c"]))
    joined = joined.filter(F.col("received_at") >= F.col("_latest"))
    within = Window.partitionBy("structure_id", "_chunk").orderBy("line_no")
    # Only atom lines are left and copies share a rank, so one pass over the text finds both.
    counted = joined.withColumns({"_first": _keep_first_copy(joined), "_seen": F.dense_rank().over(within)})
    return counted.filter("_first").select(
        "structure_id", "received_at", "line_no", "line",
        (F.col("_carry") + F.col("_seen") - 1).cast("bigint").alias("atom_idx"))


def delivery_lines(pdb_lines: DataFrame, as_of: str | None = None,
                   keep_chunk: bool = False) -> DataFrame:
    """Lines of each structure's latest delivery, each line once.

    With ``as_of`` the latest delivery at or before that time is used and
    structures without one are absent.  As in ``current_atom_lines``, the text is
    shuffled once, by (structure_id, line chunk), so one huge file is spread over
    many tasks.
    """
    rows = _chunked_rows(pdb_lines, as_of)
    latest = _latest_chunks(rows).select(F.col("structure_id").alias("_s"), F.col("_chunk").alias("_c"), "_latest")
    joined = rows.join(latest, (rows["structure_id"] == latest["_s"]) & (rows["_chunk"] == latest["_c"]))
    current = joined.filter(F.col("received_at") >= F.col("_latest"))
    current = current.withColumn("_first", _keep_first_copy(current)).filter(F.col("_first"))
    current = current.select("structure_id", "line_no", "line", "received_at", "_chunk")
    return current if keep_chunk else current.drop("_chunk")


def is_atom_record(line: Column) -> Column:
    """An atom record starts, after leading white space, with ATOM or HETATM."""
    head = ltrim_ws(line)
    return head.startswith("ATOM") | head.startswith("HETATM")


#: 1-based (start, length) of the numeric fields per layout.  ``standard`` is
#: the documented PDB layout; ``shifted`` reads x from column 31 for nine
#: characters and the later fields one column to the right, as some writers do.
LAYOUTS = {
    "standard": {"x": (31, 8), "y": (39, 8), "z": (47, 8), "occupancy": (55, 6),
                 "temperature": (61, 6)},
    "shifted": {"x": (31, 9), "y": (40, 8), "z": (48, 8), "occupancy": (56, 6),
                "temperature": (62, 6)},
}


#: 1-based (start, length) of the other fields, the same in every layout.
COMMON_FIELDS = {"records": (1, 6), "atom_id": (7, 5), "atom_name": (13, 4), "residue_name": (18, 3),
                 "residue_number": (23, 5), "atom_symbol": (77, 2)}


def atom_texts(line: Column, layout: str = "standard") -> dict[str, Column]:
    """The trimmed text of each field, cut from the unstripped line at fixed 1-based columns."""
    return {name: trim_ws(F.substring(line, *place)) for name, place in (COMMON_FIELDS | LAYOUTS[layout]).items()}


def typed_fields(texts: dict[str, Column]) -> dict[str, Column]:
    """Typed fields from their trimmed texts."""
    fields = {name: null_if_empty(texts[name]) for name in ("records", "atom_name", "residue_name", "residue_number", "atom_symbol")}
    fields |= {name: double_of(texts[name]) for name in ("x", "y", "z")}
    hetatm = fields["records"].eqNullSafe(F.lit("HETATM"))
    fields |= {name: F.when(~hetatm, double_of(texts[name])) for name in ("occupancy", "temperature")}
    return fields | {"atom_id": long_of(texts["atom_id"])}


def atom_fields(line: Column, layout: str = "standard") -> dict[str, Column]:
    """Typed fields of an atom line."""
    return typed_fields(atom_texts(line, layout))


def parse_atoms(numbered: DataFrame, extra: tuple[str, ...] = ("line_no",),
                layout: str = "standard") -> DataFrame:
    """Typed atom rows from numbered atom lines (``extra`` columns are kept).

    ``extra`` may name ``line_length``, the length of the raw line.
    """
    texts = atom_texts(F.col("line"), layout)
    kept = [F.length("line").alias(c) if c == "line_length" else F.col(c) for c in extra]
    # Typing reads a text more than once, so the texts are cut in a step of their own.
    cut = numbered.select("structure_id", "atom_idx", *[text.alias(f"_{name}") for name, text in texts.items()], *kept)
    fields = typed_fields({name: F.col(f"_{name}") for name in texts})
    return cut.select("structure_id", "atom_idx", *[fields[c].alias(c) for c in ATOM_COLUMNS[2:]], *extra)


def ingest_atoms(pdb_lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """The atoms table: every atom record of every structure's current file.

    Columns are ``ATOM_COLUMNS`` plus ``line_no`` and ``received_at``.
    """
    return parse_atoms(current_atom_lines(pdb_lines, as_of), extra=("line_no", "received_at"))


def check_atom_lines(lines: DataFrame, widths: tuple[int, ...] = ATOM_LINE_WIDTHS,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Issues of atom-record lines: wrong length (ATOM only) or non-numbers.

    ``lines`` has structure_id, line_no and line; ``keys`` names extra columns
    to carry (such as received_at).  Returns source_id, line_no, code, detail.
    """
    f = atom_fields(F.col("line"))
    atom = f["records"] == F.lit("ATOM")
    numeric = ["atom_id", "x", "y", "z"]
    atom_only = ["occupancy", "temperature"]
    bad = [F.when(f[c].isNull(), F.lit(c)) for c in numeric]
    bad += [F.when(atom & f[c].isNull(), F.lit(c)) for c in atom_only]
    length = F.length("line")
    staged = lines.filter(is_atom_record(F.col("line"))).select(
        F.col("structure_id").alias("source_id"), "line_no", *keys,
        F.when(atom & ~length.isin(*widths), F.concat(F.lit("length "), length.cast("string")))
        .alias("_len"),
        F.concat_ws(",", *bad).alias("_bad"))
    issue_codes = F.array(
        F.when(F.col("_len").isNotNull(), F.struct(F.lit("line_length").alias("code"),
                                                   F.col("_len").alias("detail"))),
        F.when(F.col("_bad") != "", F.struct(F.lit("bad_number").alias("code"),
                                             F.concat(F.lit("not a number: "), F.col("_bad"))
                                             .alias("detail"))))
    exploded = staged.filter(F.col("_len").isNotNull() | (F.col("_bad") != "")).select(
        "source_id", "line_no", *keys, F.explode(issue_codes).alias("i"))
    return exploded.filter(F.col("i").isNotNull()).select(
        "source_id", "line_no", *keys, F.col("i.code").alias("code"),
        F.col("i.detail").alias("detail"))


def check_parsed_atoms(atoms: DataFrame, widths: tuple[int, ...] = ATOM_LINE_WIDTHS) -> DataFrame:
    """``check_atom_lines`` from parsed atoms that carry line_no and line_length.

    A field that is not a number parses to NULL, so the parsed row holds
    everything the checks need and the raw line is not read again.
    """
    atom = F.col("records") == F.lit("ATOM")
    bad = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("atom_id", "x", "y", "z")]
    bad += [F.when(atom & F.col(c).isNull(), F.lit(c)) for c in ("occupancy", "temperature")]
    length = F.col("line_length")
    staged = atoms.select(
        F.col("structure_id").alias("source_id"), "line_no",
        F.when(atom & ~length.isin(*widths), F.concat(F.lit("length "), length.cast("string")))
        .alias("_len"),
        F.concat_ws(",", *bad).alias("_bad"))
    length_rows = staged.filter(F.col("_len").isNotNull()).select(
        "source_id", "line_no", F.lit("line_length").alias("code"), F.col("_len").alias("detail"))
    number_rows = staged.filter(F.col("_bad") != "").select(
        "source_id", "line_no", F.lit("bad_number").alias("code"),
        F.concat(F.lit("not a number: "), F.col("_bad")).alias("detail"))
    return length_rows.unionByName(number_rows)


def check_pdb_lines(pdb_lines: DataFrame, widths: tuple[int, ...] = ATOM_LINE_WIDTHS) -> DataFrame:
    """Line issues of every structure's current file."""
    return check_atom_lines(delivery_lines(pdb_lines), widths)


# --------------------------------------------------------------------------
# Residues
# --------------------------------------------------------------------------

def select_residues(atoms: DataFrame, names: tuple[str, ...] = (CORE, LIGAND)) -> DataFrame:
    """Atoms of the named residue kinds (exact case)."""
    return atoms.filter(F.col("residue_name").isin(*names))


def chain_of(residue_name: Column, chains: dict[str, str] | None = None) -> Column:
    chains = chains or CHAINS
    expr = None
    for name, chain in chains.items():
        expr = (F.when(residue_name == name, F.lit(chain)) if expr is None
                else expr.when(residue_name == name, F.lit(chain)))
    return expr


def assign_chains(atoms: DataFrame, chains: dict[str, str] | None = None) -> DataFrame:
    return atoms.select("structure_id", "atom_idx", "residue_name",
                        chain_of(F.col("residue_name"), chains).alias("chain_id"))


def state_of(n_atoms: Column, states: dict[int, str] | None = None) -> Column:
    states = states or LIGAND_STATES
    expr = None
    for size, state in states.items():
        expr = (F.when(n_atoms == size, F.lit(state)) if expr is None
                else expr.when(n_atoms == size, F.lit(state)))
    return expr


def classify_residues(atoms: DataFrame, ligand: str = LIGAND,
                      states: dict[int, str] | None = None) -> DataFrame:
    """One row per ligand residue (structure_id, residue_number as text)."""
    counts = (atoms.filter(F.col("residue_name") == ligand)
              .groupBy("structure_id", "residue_number")
              .agg(F.count(F.lit(1)).alias("n_atoms")))
    return counts.withColumn("state", state_of(F.col("n_atoms"), states))


def kept_ligand_atoms(atoms: DataFrame, ligand: str = LIGAND,
                      states: dict[int, str] | None = None) -> DataFrame:
    """Ligand atoms in residues of a known protonation state, with ``state``."""
    residues = classify_residues(atoms, ligand, states).filter(F.col("state").isNotNull())
    lig = atoms.filter(F.col("residue_name") == ligand)
    r = residues.select(F.col("structure_id").alias("_s"), F.col("residue_number").alias("_r"),
                        "state")
    joined = lig.join(r, (lig["structure_id"] == r["_s"])
                      & lig["residue_number"].eqNullSafe(r["_r"]), "inner")
    return joined.drop("_s", "_r")


def ligand_state_counts(atoms: DataFrame) -> DataFrame:
    residues = classify_residues(atoms)
    n = F.count(F.lit(1))
    out = residues.groupBy("structure_id").agg(
        F.count(F.when(F.col("state") == "protonated", 1)).alias("n_protonated"),
        F.count(F.when(F.col("state") == "unprotonated", 1)).alias("n_unprotonated"),
        F.count(F.when(F.col("state").isNull(), 1)).alias("n_dropped"),
        n.alias("_n"))
    return out.select("structure_id", "n_protonated", "n_unprotonated", "n_dropped",
                      F.col("n_protonated").alias("net_ligand_state"))


def renumber_residues(atoms: DataFrame) -> DataFrame:
    """``mol``: dense rank of the integer residue number within the structure.

    The ranks are computed over the distinct residue numbers of each
    structure (one row per residue, not per atom), numbered in two levels
    like line positions, and joined back.
    """
    number = to_long(F.col("residue_number"))
    staged = atoms.select("structure_id", "atom_idx", "residue_number", number.alias("_num"))
    distinct = staged.filter(F.col("_num").isNotNull()).select("structure_id", "_num").distinct()
    ranked = line_sequence(distinct, ["structure_id"], "_num", "mol", start=1)
    r = ranked.select(F.col("structure_id").alias("_s"), F.col("_num").alias("_n"), "mol")
    joined = staged.join(r, (staged["structure_id"] == r["_s"]) & (staged["_num"] == r["_n"]), "left")
    return joined.select("structure_id", "atom_idx", "residue_number", "mol")


def output_order(rows: DataFrame, tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Number each structure's output rows from 1 as ``out_idx``.

    Order: core atoms first, then ligand atoms by residue_number as text
    (NULL last), then atom_idx, then ``tie_cols``.  ``rows`` needs
    structure_id, atom_idx, residue_name and residue_number; the numbering is
    done per (structure, kind, residue, block of atom_idx) chunk so that a
    huge structure is spread over many tasks.
    """
    ligand = F.col("residue_name") != F.lit(CORE)
    staged = rows.withColumns({
        "_kind": ligand.cast("int"),
        "_rnull": F.when(ligand, F.col("residue_number").isNull()).otherwise(F.lit(False)),
        "_res": F.when(ligand, F.coalesce(F.col("residue_number"), F.lit(""))).otherwise(F.lit("")),
        "_blk": chunk_of("atom_idx"),
    })
    numbered = sequence_number(staged, ["structure_id"], ["_kind", "_rnull", "_res", "_blk"],
                               [F.col("atom_idx"), *[F.col(c).asc_nulls_first() for c in tie_cols]],
                               "out_idx", start=1, never_null=True)
    return numbered.drop("_kind", "_rnull", "_res", "_blk")


def order_atoms(atoms: DataFrame) -> DataFrame:
    core = atoms.filter(F.col("residue_name") == CORE).select(
        "structure_id", "atom_idx", "residue_name", "residue_number")
    lig = kept_ligand_atoms(atoms).select("structure_id", "atom_idx", "residue_name",
                                          "residue_number")
    return output_order(core.unionByName(lig)).select("structure_id", "atom_idx", "out_idx")


# --------------------------------------------------------------------------
# Profiles of the atoms table
# --------------------------------------------------------------------------

def residue_kind_inventory(atoms: DataFrame) -> DataFrame:
    return atoms.groupBy("residue_name", "records").agg(
        F.count(F.lit(1)).alias("n_atoms"),
        F.countDistinct("structure_id").alias("n_structures"),
    ).withColumn("kept", F.coalesce(F.col("residue_name").isin(CORE, LIGAND), F.lit(False)))


def atom_serial_check(atoms: DataFrame) -> DataFrame:
    bad = F.col("atom_id").isNull() | (F.col("atom_id") != F.col("atom_idx") + 1)
    out = atoms.groupBy("structure_id").agg(
        F.count(F.when(bad, 1)).alias("n_mismatch"),
        F.min(F.when(bad, F.col("atom_idx"))).alias("first_atom_idx"),
        F.count(F.lit(1)).alias("n_atoms"))
    return out.filter(F.col("n_mismatch") > 0)


def structure_composition(pdb_lines: DataFrame) -> DataFrame:
    """Counts of line kinds, residue kinds and models in each current file."""
    lines = delivery_lines(pdb_lines)
    f = atom_fields(F.col("line"))
    atom = is_atom_record(F.col("line"))
    res = F.when(atom, f["residue_name"])
    return lines.groupBy("structure_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(atom & (f["records"] == "ATOM"), 1)).alias("n_atom"),
        F.count(F.when(atom & (f["records"] == "HETATM"), 1)).alias("n_hetatm"),
        F.count(F.when(atom & (res == CORE), 1)).alias("n_core"),
        F.count(F.when(atom & (res == LIGAND), 1)).alias("n_ligand"),
        F.count(F.when(atom & ~F.coalesce(res.isin(CORE, LIGAND), F.lit(False)), 1)).alias("n_other"),
        F.countDistinct(F.when(atom, f["residue_number"])).alias("n_residues"),
        F.count(F.when(F.col("line").startswith("MODEL"), 1)).alias("n_models"),
    )


def structure_size_quantiles(atoms: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of atoms per structure, plus the exact maximum.

    ``percentile_approx`` keeps a mergeable sketch per partition; with the
    default accuracy its rank error is at most 1/10000 of the structures.
    """
    sizes = atoms.groupBy("structure_id").agg(F.count(F.lit(1)).alias("n"))
    stats = sizes.agg(F.percentile_approx("n", list(qs), accuracy).alias("p"),
                      F.max("n").alias("mx"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].alias("n_atoms"))
            for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("n_atoms")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.n_atoms").cast("bigint").alias("n_atoms"))


def distinct_atom_names(atoms: DataFrame) -> DataFrame:
    """Distinct non-NULL atom names per residue kind, and atoms per kind.

    Counted exactly in two aggregations: (residue_name, atom_name) pairs are
    reduced map-side first, so even a residue kind with billions of atoms
    sends only its distinct names through the shuffle.
    """
    pairs = atoms.groupBy("residue_name", "atom_name").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("residue_name").agg(
        F.count("atom_name").alias("n_names"), F.sum("_n").cast("bigint").alias("n_atoms"))
