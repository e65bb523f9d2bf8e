"""Topology files (ITP): sections, typed tables, bonded-term labels, checks.

Input is ``itp_lines`` (topology_id, line_no, line, received_at): every
version of every topology, one row per line.  The current version of a
topology is the one with the greatest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.functions.text import to_double, to_long, token, tokens, trim_ws
from pqrforge.operators.scans import line_sequence, running

#: Accepted column headers per section, as token lists (case matters).
ACCEPTED_HEADERS = {
    "moleculetype": [["Name", "nrexcl"]],
    "atoms": [["atomnr", "atomtype", "resnr", "resname", "atomname", "chargegrp", "charge",
               "mass", "element"]],
    "bonds": [["ai", "aj", "typ", "cmt", "name"], ["ai", "aj", "funct", "r", "k", "name"]],
    "angles": [["ai", "aj", "ak", "typ", "cmt", "name"],
               ["ai", "aj", "ak", "funct", "theta", "cth", "name"]],
    "dihedrals": [["ai", "aj", "ak", "ah", "typ", "cmt", "name"],
                  ["ai", "aj", "ak", "ah", "funct", "C0", "C1", "C2", "C3", "C4", "C5", "name"]],
}
#: Sections in which a comment holding the token ``Total`` is allowed.
TOTAL_ALLOWED = ("atoms", "bonds", "angles", "dihedrals")
#: Token that marks the start of improper dihedrals inside a dihedrals block.
IMPROPERS_MARKER = "impropers"
#: Atom columns of a bonded term of each kind.
TERM_ATOMS = {"bond": ["ai", "aj"], "angle": ["ai", "aj", "ak"],
              "dihedral": ["ai", "aj", "ak", "ah"]}


def latest_version(itp_lines: DataFrame) -> DataFrame:
    """Lines of each topology's latest version."""
    latest = itp_lines.groupBy("topology_id").agg(F.max("received_at").alias("received_at"))
    return itp_lines.join(latest, ["topology_id", "received_at"], "left_semi")


def tag_sections(lines: DataFrame) -> DataFrame:
    """Give every line its section (latest header at or before it) and block.

    ``lines`` holds one version per topology (see ``latest_version``).  The
    same running scan also records, per line, the line number of its block's
    header (``_header_line``) and of the latest ``impropers`` marker at or
    before it (``_marker_line``), which ``drop_impropers`` needs; the public
    columns are topology_id, line_no, line, section, block and is_header.
    """
    t = trim_ws(F.col("line"))
    is_header = t.startswith("[")
    name = trim_ws(F.regexp_extract(t, r"^\[([^\]]*)", 1))
    marker = ~is_header & F.array_contains(tokens(F.col("line")), IMPROPERS_MARKER)
    staged = lines.select("topology_id", "line_no", "line", is_header.alias("is_header"),
                          F.when(is_header, name).alias("_name"),
                          F.when(marker, F.col("line_no")).alias("_marker"))
    tagged = running(staged, ["topology_id"], "line_no", {
        "section": ("last", F.col("_name")),
        "block": ("sum", F.col("is_header").cast("bigint")),
        "_header_line": ("last", F.when(F.col("is_header"), F.col("line_no"))),
        "_marker_line": ("last", F.col("_marker")),
    })
    return tagged.select("topology_id", "line_no", "line", "section",
                         F.col("block").cast("bigint").alias("block"), "is_header",
                         "_header_line", "_marker_line")


SECTION_COLUMNS = ["topology_id", "line_no", "line", "section", "block", "is_header"]


def drop_impropers(sections: DataFrame) -> DataFrame:
    """Dihedral body lines, without the improper block after its marker.

    A line is dropped when the latest marker at or before it lies in its own
    block, i.e. after the block's header.
    """
    body = sections.filter((F.col("section") == "dihedrals") & ~F.col("is_header"))
    marked = F.col("_marker_line").isNotNull() & (
        F.col("_header_line").isNull() | (F.col("_marker_line") > F.col("_header_line")))
    return body.filter(~marked).select("topology_id", "line_no", "block", "line")


def is_data_line(line: Column) -> Column:
    t = trim_ws(line)
    return (t != "") & ~t.startswith(";") & ~t.startswith("#")


def section_data(sections: DataFrame, section: str) -> DataFrame:
    """Data lines of one section kind, with their tokens in ``tok``."""
    rows = sections.filter((F.col("section") == section) & ~F.col("is_header")
                           & is_data_line(F.col("line")))
    return rows.withColumn("tok", tokens(F.col("line")))


def topology_atoms(sections: DataFrame) -> DataFrame:
    rows = section_data(sections, "atoms")
    tok = F.col("tok")
    typed = rows.select(
        "topology_id", "line_no",
        to_long(token(tok, 1)).alias("atomnr"),
        token(tok, 2).alias("atomtype"),
        token(tok, 3).alias("resnr"),
        token(tok, 4).alias("resname"),
        token(tok, 5).alias("atomname"),
        to_long(token(tok, 6)).alias("chargegrp"),
        to_double(token(tok, 7)).alias("charge"),
        to_double(token(tok, 8)).alias("mass"),
        F.replace(token(tok, 9), F.lit("."), F.lit("")).alias("element"))
    numbered = line_sequence(typed, ["topology_id"], "line_no", "atom_idx", start=0)
    return numbered.select("topology_id", "atom_idx", "atomnr", "atomtype", "resnr", "resname",
                           "atomname", "chargegrp", "charge", "mass", "element", "line_no")


def _bonded(rows: DataFrame, names: list[str]) -> DataFrame:
    tok = F.col("tok")
    typed = rows.select("topology_id", "line_no",
                        *[to_long(token(tok, i + 1)).alias(n) for i, n in enumerate(names)])
    numbered = line_sequence(typed, ["topology_id"], "line_no", "idx", start=1)
    return numbered.select("topology_id", "idx", *names, "line_no")


def topology_bonds(sections: DataFrame) -> DataFrame:
    return _bonded(section_data(sections, "bonds"), ["ai", "aj", "typ"])


def topology_angles(sections: DataFrame) -> DataFrame:
    return _bonded(section_data(sections, "angles"), ["ai", "aj", "ak", "typ"])


def topology_dihedrals(sections: DataFrame) -> DataFrame:
    kept = drop_impropers(sections).filter(is_data_line(F.col("line")))
    return _bonded(kept.withColumn("tok", tokens(F.col("line"))), ["ai", "aj", "ak", "ah", "typ"])


def topology_molecules(sections: DataFrame) -> DataFrame:
    rows = section_data(sections, "moleculetype")
    return rows.select("topology_id", "line_no", token(F.col("tok"), 1).alias("name"),
                       to_long(token(F.col("tok"), 2)).alias("nrexcl"))


def topology_atomtypes(sections: DataFrame) -> DataFrame:
    rows = section_data(sections, "atomtypes")
    tok = F.col("tok")
    return rows.select("topology_id", "line_no", token(tok, 1).alias("name"),
                       to_long(token(tok, 2)).alias("atom_nr"),
                       to_double(token(tok, 3)).alias("mass"),
                       to_double(token(tok, 4)).alias("charge"),
                       token(tok, 5).alias("ptype"),
                       to_double(token(tok, 6)).alias("sigma"),
                       to_double(token(tok, 7)).alias("epsilon"))


def check_topology_headers(sections: DataFrame) -> DataFrame:
    """Include directives and comment lines that are not an accepted header."""
    t = trim_ws(F.col("line"))
    directives = sections.filter(t.startswith("#")).select(
        F.col("topology_id").alias("source_id"), "line_no", F.lit("directive").alias("code"),
        F.concat(F.lit("directive: "), t).alias("detail"))

    checked = ("moleculetype", "atoms", "bonds", "angles")
    comments = sections.filter(t.startswith(";") & F.col("section").isin(*checked))
    dihedral_comments = drop_impropers(sections).filter(trim_ws(F.col("line")).startswith(";")) \
        .select("topology_id", "line_no", "line", F.lit("dihedrals").alias("section"))
    candidates = comments.select("topology_id", "line_no", "line", "section") \
        .unionByName(dihedral_comments)
    tok = tokens(F.col("line"))
    accepted = None
    for section, headers in ACCEPTED_HEADERS.items():
        cond = F.col("section") == section
        match = F.lit(False)
        for h in headers:
            match = match | (tok == F.array(*[F.lit(x) for x in h]))
        if section in TOTAL_ALLOWED:
            match = match | F.array_contains(tok, "Total")
        accepted = F.when(cond, match) if accepted is None else accepted.when(cond, match)
    bad = candidates.filter(~accepted).select(
        F.col("topology_id").alias("source_id"), "line_no", F.lit("bad_header").alias("code"),
        F.concat(F.lit("unexpected comment in "), F.col("section"), F.lit(": "),
                 trim_ws(F.col("line"))).alias("detail"))
    return directives.unionByName(bad)


def atom_names(top_atoms: DataFrame) -> DataFrame:
    """(topology_id, atomnr) -> atomname of the first atom with that number."""
    return top_atoms.filter(F.col("atomnr").isNotNull()).groupBy("topology_id", "atomnr").agg(
        F.min(F.struct("atom_idx", "atomname")).getField("atomname").alias("atomname"))


def label_terms(terms: DataFrame, top_atoms: DataFrame, atom_cols: list[str]) -> DataFrame:
    """Label each bonded term with its atoms' names joined by ``-``.

    The term is unrolled into one row per atom, looked up in one join, and
    folded back by (topology_id, idx); the name is NULL unless every atom
    resolves to a non-NULL name.
    """
    k = len(atom_cols)
    names = atom_names(top_atoms).select(F.col("topology_id").alias("_t"),
                                         F.col("atomnr").alias("_nr"), "atomname")
    unrolled = terms.select("topology_id", "idx", *atom_cols,
                            F.posexplode(F.array(*[F.col(c) for c in atom_cols])).alias("_pos", "_nr_"))
    joined = unrolled.join(names, (unrolled["topology_id"] == names["_t"])
                           & (unrolled["_nr_"] == names["_nr"]), "left")
    folded = joined.groupBy("topology_id", "idx", *atom_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col("atomname")))).alias("_parts"),
        F.count("atomname").alias("_ok"))
    name = F.when(F.col("_ok") == k, F.array_join(F.col("_parts").getField("atomname"), "-"))
    return folded.select("topology_id", "idx", *atom_cols, name.alias("name"))


def label_bonds(bonds: DataFrame, top_atoms: DataFrame) -> DataFrame:
    return label_terms(bonds, top_atoms, TERM_ATOMS["bond"])


def label_angles(angles: DataFrame, top_atoms: DataFrame) -> DataFrame:
    return label_terms(angles, top_atoms, TERM_ATOMS["angle"])


def label_dihedrals(dihedrals: DataFrame, top_atoms: DataFrame) -> DataFrame:
    return label_terms(dihedrals, top_atoms, TERM_ATOMS["dihedral"])


def unresolved_bonded_terms(labelled: dict[str, DataFrame]) -> DataFrame:
    """Per (topology, term kind): terms whose label is NULL, and all terms."""
    parts = [df.groupBy("topology_id").agg(
        F.count(F.when(F.col("name").isNull(), 1)).alias("n_unresolved"),
        F.count(F.lit(1)).alias("n_terms")).withColumn("term", F.lit(term))
        for term, df in labelled.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_unresolved") > 0).select("topology_id", "term", "n_unresolved",
                                                        "n_terms")


def topology_net_charge(sections: DataFrame, top_atoms: DataFrame) -> DataFrame:
    """Summed atom charge next to the total declared in an atoms comment."""
    t = trim_ws(F.col("line"))
    ws_tokens = F.array_remove(F.split(t, r"\s+"), "")
    declared = sections.filter((F.col("section") == "atoms") & ~F.col("is_header")
                               & t.startswith(";") & F.array_contains(ws_tokens, "Total")) \
        .groupBy("topology_id").agg(
            F.max(F.struct(F.col("line_no"), F.element_at(ws_tokens, -1).alias("v")))
            .getField("v").alias("_last"))
    sums = top_atoms.groupBy("topology_id").agg(
        F.count(F.lit(1)).alias("n_atoms"), F.coalesce(F.sum("charge"), F.lit(0.0)).alias("total_charge"))
    ids = sections.select("topology_id").distinct()
    out = ids.join(sums, "topology_id", "left").join(declared, "topology_id", "left")
    return out.select("topology_id", F.coalesce("n_atoms", F.lit(0)).cast("bigint").alias("n_atoms"),
                      F.coalesce("total_charge", F.lit(0.0)).alias("total_charge"),
                      to_double(F.col("_last")).alias("declared_total"))
