"""Charges, radii and chains for the atoms of requested structures.

Atoms get the keys of their request once, and every lookup is an equi-join by
the file key plus an atom key.  A topology that many structures share is salted,
so that its atoms spread over many join partitions:

* core charge: topology atom with ``atomnr = atom_id``;
* core atom type: topology core atom at the same ``atom_idx``;
* ligand charge: template atom of the residue's protonation state with the
  same name;
* radius: radius-table entry keyed by (resname, atom type or atom name).

Unmatched atoms keep a NULL; repeated lookup keys repeat the atom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.operators import structure as st


def requests_with(current: DataFrame, topology: bool = False, ff: bool = False) -> DataFrame:
    rows = current
    if topology:
        rows = rows.filter(F.col("topology_id").isNotNull())
    if ff:
        rows = rows.filter(F.col("ff_id").isNotNull())
    return rows.select("structure_id", "topology_id", "ff_id", *[c for c in ("_salts",) if c in rows.columns])


#: Structures per salt: a topology shared by more structures is split over
#: proportionally many tasks.
STRUCTURES_PER_SALT = 2000


def topology_salts(req: DataFrame, structures_per_salt: int) -> DataFrame:
    """(topology_id, _salts): how many parts the structures of each topology form."""
    if "_salts" in req.columns:
        return req.select("topology_id", "_salts").distinct()
    return req.filter(F.col("topology_id").isNotNull()).groupBy("topology_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(structures_per_salt)).cast("int").alias("_salts"))


def _salt() -> Column:
    return F.coalesce(F.pmod(F.xxhash64("structure_id"), F.col("_salts")).cast("int"), F.lit(0))


def _once_per_salt(per_topology: DataFrame, salts: DataFrame) -> DataFrame:
    return per_topology.join(salts, "topology_id").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")


def with_request(atoms: DataFrame, current: DataFrame) -> DataFrame:
    """Atoms of requested structures with topology_id, ff_id and the salt of their structure.

    Atoms that carry them already pass through, so a chain of lookups joins the requests once.
    """
    if "_salt" in atoms.columns:
        return atoms
    req = requests_with(current)
    if "_salts" not in req.columns:
        req = req.join(topology_salts(req, STRUCTURES_PER_SALT), "topology_id", "left")
    return atoms.join(req.select("structure_id", "topology_id", "ff_id", _salt().alias("_salt")), "structure_id")


def look_up(atoms: DataFrame, per_topology: DataFrame, current: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Atoms with the matching rows of their topology, or NULLs.

    ``keys`` maps columns of ``atoms`` to those of ``per_topology``, which has
    topology_id and otherwise no column that ``atoms`` has.
    """
    salts = topology_salts(requests_with(current), STRUCTURES_PER_SALT)
    table = _once_per_salt(per_topology, salts).withColumnsRenamed({"topology_id": "_t", "_salt": "_part"})
    same = (F.col("topology_id") == F.col("_t")) & (F.col("_salt") == F.col("_part"))
    for mine, theirs in keys.items():
        same = same & (F.col(mine) == F.col(theirs))
    return atoms.join(table, same, "left").drop("_t", "_part")


def _core_atoms(atoms: DataFrame) -> DataFrame:
    return atoms.filter(F.col("residue_name") == st.CORE)


# --------------------------------------------------------------------------
# Charges
# --------------------------------------------------------------------------

def charge_by_serial(top_atoms: DataFrame) -> DataFrame:
    """(topology_id, atomnr) -> charge of the first atom with that number."""
    return top_atoms.filter(F.col("atomnr").isNotNull()).groupBy("topology_id", "atomnr").agg(
        F.min(F.struct("atom_idx", "charge")).getField("charge").alias("_charge"))


def core_charges(atoms: DataFrame, top_atoms: DataFrame, current: DataFrame) -> DataFrame:
    """Core atoms with the charge their topology lists for their serial number."""
    core = with_request(_core_atoms(atoms), current).filter(F.col("topology_id").isNotNull())
    joined = look_up(core, charge_by_serial(top_atoms), current, {"atom_id": "atomnr"})
    return joined.select(*core.columns, F.col("_charge").alias("charge"))


def charge_templates(top_atoms: DataFrame, ligand: str = st.LIGAND,
                     states: dict[int, str] | None = None) -> DataFrame:
    """Template atoms per topology and protonation state.

    A ligand residue (topology_id, resnr) of 13 atoms is a protonated
    candidate, of 12 an unprotonated one; the candidate with the smallest
    resnr as text is the template.
    """
    lig = top_atoms.filter(F.col("resname") == ligand)
    sizes = lig.groupBy("topology_id", "resnr").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("state", st.state_of(F.col("_n"), states)).filter(
        F.col("state").isNotNull())
    chosen = sizes.groupBy("topology_id", "state").agg(F.min("resnr").alias("_resnr"))
    c = chosen.withColumnRenamed("topology_id", "_t")
    joined = lig.join(c, (lig["topology_id"] == c["_t"]) & (lig["resnr"] == c["_resnr"]))
    return joined.select("topology_id", "state", "resnr", "atom_idx", "atomname", "charge")


def ligand_charges(atoms: DataFrame, templates: DataFrame, current: DataFrame) -> DataFrame:
    """Kept ligand atoms with the charge of the same-named template atom."""
    lig = with_request(st.kept_ligand_atoms(atoms), current).filter(F.col("topology_id").isNotNull())
    t = templates.select("topology_id", F.col("state").alias("_state"), F.col("atomname").alias("_name"),
                         F.col("atom_idx").alias("tpl_idx"), "charge")
    joined = look_up(lig, t, current, {"state": "_state", "atom_name": "_name"})
    return joined.select(*lig.columns, "tpl_idx", "charge")


def assign_charges(core: DataFrame, ligand: DataFrame) -> DataFrame:
    c = core.select("structure_id", "atom_idx", F.lit("core").alias("kind"), "residue_number",
                    "charge")
    lg = ligand.select("structure_id", "atom_idx", F.lit("ligand").alias("kind"), "residue_number",
                       "charge")
    return c.unionByName(lg)


# --------------------------------------------------------------------------
# Atom types and radii
# --------------------------------------------------------------------------

def core_atom_types(atoms: DataFrame, top_atoms: DataFrame, current: DataFrame) -> DataFrame:
    """Core atoms with the atom type of the topology core atom at the same row."""
    core = with_request(_core_atoms(atoms), current).filter(F.col("topology_id").isNotNull())
    types = top_atoms.filter(F.col("resname") == st.CORE).select(
        "topology_id", F.col("atom_idx").alias("_i"), "atomtype")
    joined = look_up(core, types, current, {"atom_idx": "_i"})
    return joined.select(*core.columns, "atomtype")


def _radius_entries(force_field: DataFrame, resname: str) -> DataFrame:
    return force_field.filter(F.col("resname") == resname).select(
        F.col("ff_id").alias("_f"), F.col("atom_name").alias("_key"), "radius",
        F.col("line_no").alias("ff_line_no"))


def core_radii(typed_core: DataFrame, force_field: DataFrame, current: DataFrame) -> DataFrame:
    """Typed core atoms with the radius listed for their atom type.

    ``typed_core`` comes from ``core_atom_types``; the result keeps its
    columns and adds ff_id, lookup_key, radius and ff_line_no.
    """
    core = with_request(typed_core, current).filter(F.col("ff_id").isNotNull())
    entries = _radius_entries(force_field, st.CORE)
    joined = core.join(entries, (core["ff_id"] == entries["_f"])
                       & (core["atomtype"] == entries["_key"]), "left")
    return joined.select(*core.columns, F.col("atomtype").alias("lookup_key"), "radius",
                         "ff_line_no")


def ligand_radii(ligand_atoms: DataFrame, force_field: DataFrame, current: DataFrame) -> DataFrame:
    """Kept ligand atoms with the radius listed for their atom name."""
    lig = with_request(ligand_atoms, current).filter(F.col("ff_id").isNotNull())
    entries = _radius_entries(force_field, st.LIGAND)
    joined = lig.join(entries, (lig["ff_id"] == entries["_f"])
                      & (lig["atom_name"] == entries["_key"]), "left")
    return joined.select(*lig.columns, F.col("atom_name").alias("lookup_key"), "radius",
                         "ff_line_no")


def assign_radii(core: DataFrame, ligand: DataFrame) -> DataFrame:
    ligand = ligand.filter(F.col("topology_id").isNotNull())
    c = core.select("structure_id", "atom_idx", F.lit("core").alias("kind"), "radius", "ff_line_no",
                    "ff_id", F.lit(st.CORE).alias("resname"), "lookup_key")
    lg = ligand.select("structure_id", "atom_idx", F.lit("ligand").alias("kind"), "radius",
                       "ff_line_no", "ff_id", F.lit(st.LIGAND).alias("resname"), "lookup_key")
    return c.unionByName(lg)


def force_field_coverage(radii: DataFrame) -> DataFrame:
    """Missing radius-table keys with the atoms and structures they affect."""
    missing = radii.filter(F.col("radius").isNull())
    return missing.groupBy("ff_id", "resname", "lookup_key").agg(
        F.count(F.lit(1)).alias("n_atoms"), F.countDistinct("structure_id").alias("n_structures"))


# --------------------------------------------------------------------------
# Checks and the assembled conversion
# --------------------------------------------------------------------------

def expand_per_structure(req: DataFrame, per_topology: DataFrame,
                         structures_per_salt: int = STRUCTURES_PER_SALT) -> DataFrame:
    """Pair every request (structure_id, topology_id) with its topology's rows.

    A plain join on topology_id sends all structures of a popular topology,
    and all the rows they expand into, to one task.  Here each topology gets
    ``ceil(structures / structures_per_salt)`` salts: its requests are spread
    over them by a hash of structure_id and only its own rows are replicated
    once per salt, so the work of a hot topology is split evenly.
    """
    salts = topology_salts(req, structures_per_salt)
    salted_req = req.join(salts, "topology_id").withColumn("_salt", _salt()).drop("_salts")
    salted_rows = _once_per_salt(per_topology, salts)
    return salted_req.join(salted_rows, ["topology_id", "_salt"]).drop("_salt")


def check_core_alignment(atoms: DataFrame, top_atoms: DataFrame, current: DataFrame) -> DataFrame:
    """Positions where structure and topology core atoms differ."""
    req = requests_with(current, topology=True).select("structure_id", "topology_id")
    mine = _core_atoms(atoms).join(req.select("structure_id"), "structure_id", "left_semi").select(
        F.col("structure_id").alias("s_id"), F.col("atom_idx").alias("s_idx"), "atom_name", "line_no")
    theirs = top_atoms.filter(F.col("resname") == st.CORE).select(
        "topology_id", F.col("atom_idx").alias("t_idx"), "atomname")
    expected = expand_per_structure(req, theirs).select(
        F.col("structure_id").alias("t_id"), "t_idx", "atomname")
    both = mine.join(expected, (mine["s_id"] == expected["t_id"]) & (mine["s_idx"] == expected["t_idx"]),
                     "full_outer")
    differs = both.filter(~F.col("atom_name").eqNullSafe(F.col("atomname"))
                          | F.col("s_id").isNull() | F.col("t_id").isNull())
    detail = F.concat(F.lit("structure "), F.coalesce(F.col("atom_name"), F.lit("-")),
                      F.lit(" / topology "), F.coalesce(F.col("atomname"), F.lit("-")))
    return differs.select(F.coalesce("s_id", "t_id").alias("source_id"),
                          F.coalesce("s_idx", "t_idx").alias("atom_idx"), "line_no",
                          F.lit("core_mismatch").alias("code"), detail.alias("detail"))


PQR_COLUMNS = ["structure_id", "out_idx", "records", "atom_id", "atom_name", "residue_name",
               "chain_id", "residue_number", "x", "y", "z", "charge", "radius"]


def convertible_requests(current: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Requests with a topology and a radius table, but for the structures in ``excluded``.

    They carry the number of salts of their topology, so that the lookups need not count again.
    """
    req = requests_with(current, topology=True, ff=True)
    if excluded is not None:
        req = req.join(excluded.select("structure_id"), "structure_id", "left_anti")
    return req.join(topology_salts(req, STRUCTURES_PER_SALT), "topology_id")


def charged_rows(atoms: DataFrame, top_atoms: DataFrame, force_field: DataFrame, req: DataFrame,
                 templates: DataFrame) -> DataFrame:
    """Every kept atom of the structures in ``req`` with charge and radius, in no order."""
    mine = with_request(atoms, req)
    charged_core = core_charges(mine, top_atoms, req)
    typed = core_atom_types(charged_core, top_atoms, req)
    core = core_radii(typed, force_field, req).withColumns(
        {"tpl_idx": F.lit(None).cast("bigint"), "state": F.lit(None).cast("string")})

    lig_charged = ligand_charges(mine, templates, req)
    lig = ligand_radii(lig_charged, force_field, req)

    cols = ["structure_id", "atom_idx", "records", "atom_id", "atom_name", "residue_name",
            "residue_number", "atom_symbol", "state", "x", "y", "z", "charge", "radius", "ff_line_no", "tpl_idx"]
    return core.select(*cols).unionByName(lig.select(*cols))


def in_output_order(rows: DataFrame) -> DataFrame:
    """The PQR table from ``charged_rows``.

    ``out_idx`` fixes the output order: core first, ligands by residue number as
    text, then atom_idx, then the matched radius-table line.  The rows are read
    twice, once to count and once to number them: store them before.
    """
    chained = rows.withColumn("chain_id", st.chain_of(F.col("residue_name")))
    return st.output_order(chained, tie_cols=("ff_line_no", "tpl_idx")).select(*PQR_COLUMNS)


def convert(atoms: DataFrame, top_atoms: DataFrame, force_field: DataFrame, current: DataFrame) -> DataFrame:
    """The PQR table: every kept atom of every requested structure."""
    return in_output_order(charged_rows(atoms, top_atoms, force_field, convertible_requests(current), charge_templates(top_atoms)))
