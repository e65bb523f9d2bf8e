"""Jobs over an input folder: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables ``pdb_lines``, ``itp_lines``,
``ff_lines`` and ``manifest`` as Parquet.  Jobs that maintain tables write
them below ``out_dir``; when it is not given, a new folder below the
session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pqrforge import schemas
from pqrforge.functions import text as tx
from pqrforge.operators import enrich, export, forcefield, graph, manifest, quality, reports
from pqrforge.operators import structure as st
from pqrforge.operators import topology as tp
from pqrforge.plans.corpus import Corpus, first_issue
from pqrforge.session import work_dir
from pqrforge.sources.folders import sync_folder
from pqrforge.sources.tables import table_path
from pqrforge.sources.text_files import as_ff_lines, as_itp_lines, as_pdb_lines, read_text_files
from pqrforge.sources.writers import read_groups, replace_groups, upsert_newer, write_parquet

#: Point in time used when ``structures_as_of`` is run without one.
DEFAULT_AS_OF = "2026-04-01 00:00:00"
#: Point in time that ``solver_rerun_list`` compares with when run without one.
DEFAULT_RERUN_SINCE = "2026-03-14 00:00:00"
#: Literal removed from run labels when ``remove_literal`` is run without one.
DEFAULT_LITERAL = "(draft)"

#: The request table: every request that was merged, each once.
SEEN_REQUESTS = T.StructType([
    T.StructField("structure_id", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("topology_id", T.StringType()), T.StructField("ff_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampType())])
#: The request history: every request with the span in which it was current.
REQUEST_HISTORY = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("structure_id", T.StringType()),
    T.StructField("topology_id", T.StringType()), T.StructField("ff_id", T.StringType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType())])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)


# ----------------------------------------------------------------------------
# Lines and coordinate files
# ----------------------------------------------------------------------------

def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the current version of every file of all three kinds."""
    c = Corpus(spark, tables_dir)
    pdb = st.delivery_lines(c.pdb_lines).select(
        F.lit("structure").alias("kind"), F.col("structure_id").alias("source_id"), "line_no", "line")
    itp = tp.latest_version(c.itp_lines).dropDuplicates(["topology_id", "line_no"]).select(
        F.lit("topology").alias("kind"), F.col("topology_id").alias("source_id"), "line_no", "line")
    ff = c.ff_lines.dropDuplicates(["ff_id", "line_no"]).select(
        F.lit("force_field").alias("kind"), F.col("ff_id").alias("source_id"), "line_no", "line")
    return pdb.unionByName(itp).unionByName(ff)


def ingest_structure_files(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the atoms table and its line issues; return the atoms table."""
    c = Corpus(spark, tables_dir)
    out = _out(spark, out_dir, "structures")
    c.materialize(out, "atoms")
    write_parquet(c.pdb_issues, f"{out}/pdb_issues")
    return spark.read.parquet(f"{out}/atoms").select(*st.ATOM_COLUMNS)


def pdb_atom_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).atom_rows().filter(F.col("records") == "ATOM")


def pdb_hetatm_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).atom_rows().filter(F.col("records") == "HETATM")


def check_pdb_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).pdb_issues


def structures_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Atoms of every structure's file as delivered at or before ``as_of``."""
    c = Corpus(spark, tables_dir)
    return st.ingest_atoms(c.pdb_lines, as_of=as_of).select(*st.ATOM_COLUMNS, "received_at")


def upsert_structure_atoms(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Merge every delivery into an atoms table kept per structure.

    All deliveries are parsed (each on its own), and the merge keeps, per
    structure, the delivery with the greatest received_at; re-running the
    merge or merging older deliveries afterwards changes nothing.
    """
    c = Corpus(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'atoms-table')}/atoms"
    merge_deliveries(spark, path, c.pdb_lines)
    return read_atoms_table(spark, path)


def merge_deliveries(spark: SparkSession, path: str, pdb_lines: DataFrame) -> None:
    """Merge the deliveries in ``pdb_lines`` into the atoms table at ``path``."""
    atoms = st.parse_atoms(st.current_atom_lines(pdb_lines), extra=("received_at",))
    upsert_newer(spark, path, atoms, pdb_lines.select("structure_id", "received_at"), "structure_id", "received_at")


def read_atoms_table(spark: SparkSession, path: str) -> DataFrame:
    return read_groups(spark, path, "structure_id", schemas.ATOMS_WITH_TIME)


def select_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.select_residues(Corpus(spark, tables_dir).atom_rows())


def assign_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.assign_chains(Corpus(spark, tables_dir).atoms)


def classify_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.classify_residues(Corpus(spark, tables_dir).atoms)


def renumber_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.renumber_residues(Corpus(spark, tables_dir).atoms)


def ligand_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.ligand_state_counts(Corpus(spark, tables_dir).atoms)


def order_atoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    # The order reads the atoms several times; four stored columns spare numbering the lines each time.
    path = f"{work_dir(spark, 'atom-order')}/atoms"
    write_parquet(c.atoms.select("structure_id", "atom_idx", "residue_name", "residue_number").filter(F.col("residue_name").isin(st.CORE, st.LIGAND)), path)
    return st.order_atoms(spark.read.parquet(path))


def residue_kind_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.residue_kind_inventory(Corpus(spark, tables_dir).atoms)


def atom_serial_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.atom_serial_check(Corpus(spark, tables_dir).atoms)


def structure_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.structure_composition(Corpus(spark, tables_dir).pdb_lines)


def structure_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.structure_size_quantiles(Corpus(spark, tables_dir).atoms)


def distinct_atom_names_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.distinct_atom_names(Corpus(spark, tables_dir).atoms)


def daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_intake(Corpus(spark, tables_dir).pdb_lines)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delivery_audit(Corpus(spark, tables_dir).pdb_lines)


def delivery_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return reports.delivery_line_changes(c.pdb_lines, "structure_id", "structure").unionByName(
        reports.delivery_line_changes(c.itp_lines, "topology_id", "topology"))


# ----------------------------------------------------------------------------
# Requests
# ----------------------------------------------------------------------------

def current_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every request into the current-request table and return it."""
    c = Corpus(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'requests')}/requests"
    merge_requests(spark, path, c.manifest)
    return read_current_requests(spark, path)


def merge_requests(spark: SparkSession, path: str, new_requests: DataFrame) -> None:
    """Add new requests to the request table at ``path``, which holds each distinct one once."""
    _add_rows(spark, path, new_requests, SEEN_REQUESTS)


def read_current_requests(spark: SparkSession, path: str) -> DataFrame:
    """Each structure's current request and number of requests, exact across merges."""
    return manifest.current_manifest(read_groups(spark, path, "structure_id", SEEN_REQUESTS))


def _add_rows(spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType) -> None:
    """Add rows to the groups of their structures, each distinct row once."""
    rows = rows.select(*schema.fieldNames())
    held = read_groups(spark, path, "structure_id", schema) \
        .join(rows.select("structure_id").distinct(), "structure_id", "left_semi")
    replace_groups(spark, path, rows.unionByName(held).distinct(), "structure_id")


def manifest_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every request into the history table and return it."""
    c = Corpus(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'history')}/request_history"
    merge_history(spark, path, c.manifest)
    return read_groups(spark, path, "structure_id", REQUEST_HISTORY).select(
        "request_id", "structure_id", "topology_id", "ff_id", "valid_from", "valid_to", "is_current")


def merge_history(spark: SparkSession, path: str, new_requests: DataFrame) -> None:
    """Add new requests to the history, closing each structure's previous row."""
    incoming = new_requests.select("request_id", "structure_id", "topology_id", "ff_id",
                                   "submitted_at")
    old = read_groups(spark, path, "structure_id", REQUEST_HISTORY) \
        .join(incoming.select("structure_id").distinct(), "structure_id", "left_semi") \
        .select("request_id", "structure_id", "topology_id", "ff_id", F.col("valid_from").alias("submitted_at"))
    incoming = incoming.unionByName(old)
    replace_groups(spark, path, manifest.manifest_history(incoming), "structure_id")


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return manifest.arrival_lag(c.current, c.pdb_lines)


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return manifest.orphan_files(c.current, c.pdb_lines, c.itp_lines)


def remove_literal(spark: SparkSession, tables_dir: str, text: str = DEFAULT_LITERAL) -> DataFrame:
    m = Corpus(spark, tables_dir).manifest
    return m.select("request_id", "run_label", tx.remove_literal("run_label", text).alias("cleaned"))


def extract_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Corpus(spark, tables_dir).manifest.filter(F.col("note").isNotNull())
    return m.select("request_id", F.posexplode(tx.quoted_spans("note")).alias("pos", "span")) \
        .select("request_id", F.col("pos").cast("bigint").alias("pos"), "span")


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Corpus(spark, tables_dir).manifest
    return m.select("request_id", "run_label", tx.normalize_label("run_label").alias("label"))


# ----------------------------------------------------------------------------
# Topologies
# ----------------------------------------------------------------------------

def tag_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).sections.select(*tp.SECTION_COLUMNS)


def drop_impropers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.drop_impropers(Corpus(spark, tables_dir).sections)


def topology_atoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).top_atoms.drop("line_no")


def topology_bonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).bonds.drop("line_no")


def topology_angles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).angles.drop("line_no")


def topology_dihedrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).dihedrals.drop("line_no")


def topology_molecules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).molecules


def topology_atomtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).atomtypes


def check_topology_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).topology_issues


def label_bonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return tp.label_bonds(c.bonds, c.top_atoms)


def label_angles(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return tp.label_angles(c.angles, c.top_atoms)


def label_dihedrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return tp.label_dihedrals(c.dihedrals, c.top_atoms)


def unresolved_bonded_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return tp.unresolved_bonded_terms({
        "bond": tp.label_bonds(c.bonds, c.top_atoms),
        "angle": tp.label_angles(c.angles, c.top_atoms),
        "dihedral": tp.label_dihedrals(c.dihedrals, c.top_atoms)})


def bond_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return graph.bond_graph_components(c.top_atoms, c.bonds)


def topology_net_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return tp.topology_net_charge(c.sections, c.top_atoms)


def ingest_topology_files(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the six topology tables (bonded terms labelled) and header issues.

    Returns per-topology row counts of the written tables.
    """
    c = Corpus(spark, tables_dir)
    out = _out(spark, out_dir, "topologies")
    c.materialize(f"{out}/work", "sections")
    c.materialize(f"{out}/work", "top_atoms")
    labelled = {
        "top_atoms": c.top_atoms.drop("line_no"),
        "bonds": tp.label_bonds(c.bonds, c.top_atoms),
        "angles": tp.label_angles(c.angles, c.top_atoms),
        "dihedrals": tp.label_dihedrals(c.dihedrals, c.top_atoms),
        "molecules": c.molecules,
        "atomtypes": c.atomtypes,
        "topology_issues": c.topology_issues,
    }
    for name, df in labelled.items():
        write_parquet(df, f"{out}/{name}")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in labelled}
    ids = tp.latest_version(c.itp_lines).select("topology_id").distinct()
    counts = ids
    for name, col in [("top_atoms", "n_atoms"), ("bonds", "n_bonds"), ("angles", "n_angles"),
                      ("dihedrals", "n_dihedrals"), ("molecules", "n_molecules"),
                      ("atomtypes", "n_atomtypes")]:
        n = stored[name].groupBy("topology_id").agg(F.count(F.lit(1)).alias(col))
        counts = counts.join(n, "topology_id", "left")
    issues = stored["topology_issues"].groupBy(F.col("source_id").alias("topology_id")).agg(
        F.count(F.lit(1)).alias("n_issues"))
    counts = counts.join(issues, "topology_id", "left")
    cols = ["n_atoms", "n_bonds", "n_angles", "n_dihedrals", "n_molecules", "n_atomtypes", "n_issues"]
    return counts.select("topology_id", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                                          for x in cols])


# ----------------------------------------------------------------------------
# Radius tables
# ----------------------------------------------------------------------------

def force_field_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed radius-table entries and return them."""
    c = Corpus(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'radii')}/force_field"
    write_parquet(c.force_field, path)
    return spark.read.parquet(path)


def duplicate_force_field_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forcefield.duplicate_force_field_keys(Corpus(spark, tables_dir).force_field)


# ----------------------------------------------------------------------------
# Charges, radii and checks
# ----------------------------------------------------------------------------

def charge_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).templates


def template_net_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.template_net_charge(Corpus(spark, tables_dir).templates)


def core_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return enrich.core_charges(c.atoms, c.top_atoms, c.current).select(
        "structure_id", "atom_idx", "atom_id", "charge")


def ligand_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return enrich.ligand_charges(c.atoms, c.templates, c.current).select(
        "structure_id", "atom_idx", "residue_number", "state", "atom_name", "charge")


def core_atom_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return enrich.core_atom_types(c.atoms, c.top_atoms, c.current).select(
        "structure_id", "atom_idx", "atom_name", "atomtype")


def _core_radii(c: Corpus) -> DataFrame:
    return enrich.core_radii(enrich.core_atom_types(c.atoms, c.top_atoms, c.current),
                             c.force_field, c.current)


def _ligand_radii(c: Corpus) -> DataFrame:
    return enrich.ligand_radii(st.kept_ligand_atoms(c.atoms), c.force_field, c.current)


def core_radii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _core_radii(Corpus(spark, tables_dir)).select(
        "structure_id", "atom_idx", "atomtype", "radius", "ff_line_no")


def ligand_radii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ligand_radii(Corpus(spark, tables_dir)).select(
        "structure_id", "atom_idx", "atom_name", "radius", "ff_line_no")


def assign_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return enrich.assign_charges(enrich.core_charges(c.atoms, c.top_atoms, c.current),
                                 enrich.ligand_charges(c.atoms, c.templates, c.current))


def _assign_radii(c: Corpus) -> DataFrame:
    return enrich.assign_radii(_core_radii(c), _ligand_radii(c))


def assign_radii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assign_radii(Corpus(spark, tables_dir)).select(
        "structure_id", "atom_idx", "kind", "radius", "ff_line_no")


def force_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.force_field_coverage(_assign_radii(Corpus(spark, tables_dir)))


def check_core_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).alignment_issues


def input_issue_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the issues table and return it."""
    c = Corpus(spark, tables_dir)
    out = _out(spark, out_dir, "issues")
    store_shared_inputs(c, out)
    c.materialize(out, "issues")
    return spark.read.schema(schemas.INPUT_ISSUES).parquet(f"{out}/issues")


def store_shared_inputs(c: Corpus, out: str) -> None:
    """Write the tables that checks and conversion both read, and use the copies."""
    c.materialize_together(f"{out}/tables", ("atoms",), ("sections", "top_atoms", "templates"), ("force_field",), ("current",))


# ----------------------------------------------------------------------------
# The conversion
# ----------------------------------------------------------------------------

def convert_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   on_error: str = "drop", export_files: bool = True) -> tuple[Corpus, str]:
    """Ingest, validate, convert and export; return the corpus and output folder.

    Parsed inputs and the issues table are written first and read back, so
    the checks and the conversion share one parse.  With ``on_error="fail"``
    the run stops before converting when any issue exists; with ``"drop"``
    structures with issues are left out.
    """
    c = Corpus(spark, tables_dir)
    out = _out(spark, out_dir, "conversion")
    convert_inputs(spark, c, out, on_error, export_files)
    return c, out


def convert_inputs(spark: SparkSession, c: Corpus, out: str, on_error: str = "drop",
                   export_files: bool = True) -> None:
    """The conversion steps of ``convert_corpus`` for a corpus, writing below ``out``."""
    charge_inputs(spark, c, out, on_error)
    c.materialize(out, "pqr")
    if export_files:
        export.write_text_files(export.pqr_text(c.pqr), f"{out}/pqr_files")


def charge_inputs(spark: SparkSession, c: Corpus, out: str, on_error: str = "drop") -> None:
    """Check the inputs and store the atoms of sound structures with charge and radius, in no order."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    store_shared_inputs(c, out)
    c.materialize(out, "issues")
    if on_error == "fail" and first_issue(c.issues):
        raise ValueError(f"input issues found; see {out}/issues")
    c.materialize(f"{out}/tables", "convertible", "charged")


def structures_to_pqr(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      on_error: str = "drop") -> DataFrame:
    """Every atom of every convertible structure with charge, radius and chain."""
    c, _ = convert_corpus(spark, tables_dir, out_dir, on_error)
    return c.pqr


def export_pqr_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render and write one PQR file per structure; return the rendered lines."""
    c, out = convert_corpus(spark, tables_dir, out_dir, export_files=False)
    lines = export.pqr_text(c.pqr)
    write_parquet(lines, f"{out}/pqr_lines")
    stored = spark.read.parquet(f"{out}/pqr_lines")
    export.write_text_files(stored, f"{out}/pqr_files")
    return stored


def verify_pqr_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert and export, then read the written files back and compare them line by line.

    Returns, per exported structure, the number of lines expected, the number
    read back from its file and the number that differ (0 for a sound export).
    """
    out = _out(spark, out_dir, "conversion")
    rendered = export_pqr_files(spark, tables_dir, out)
    written = read_text_files(spark, f"{out}/pqr_files", key_column="structure_id") \
        .withColumnRenamed("source_id", "structure_id")
    report = export.compare_written(rendered, written)
    write_parquet(report, f"{out}/export_check")
    return spark.read.parquet(f"{out}/export_check")


def pqr_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert and export, then parse the written PQR files back into typed atom rows."""
    _, out = convert_corpus(spark, tables_dir, out_dir)
    written = read_text_files(spark, f"{out}/pqr_files", key_column="structure_id")
    return export.parse_pqr(written.withColumnRenamed("source_id", "structure_id"))


def residue_alias_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert after renaming residues and atoms by the table ``alias_rules``."""
    c = Corpus(spark, tables_dir, aliases=spark.read.parquet(table_path(tables_dir, "alias_rules")))
    convert_inputs(spark, c, _out(spark, out_dir, "renamed"), export_files=False)
    return c.pqr


def corpus_as_of(spark: SparkSession, now: Corpus, as_of: str) -> Corpus:
    """The corpus as it was at ``as_of`` (UTC): only the files and requests that had come.  Radius tables have no times."""
    return Corpus.of_frames(
        spark, ff_lines=now.ff_lines, manifest=now.manifest.filter(F.col("submitted_at") <= tx.utc_timestamp(as_of)),
        **{name: getattr(now, name).filter(F.col("received_at") <= tx.utc_timestamp(as_of)) for name in ("pdb_lines", "itp_lines")})


def sync_pqr_folder(spark: SparkSession, c: Corpus, folder: str) -> DataFrame:
    """Convert the corpus and bring ``folder`` up to date, with a file ``<structure_id>.pqr`` for each structure.

    Unchanged files stay untouched and replaced ones are kept under a number; returns what was done to each.
    """
    convert_inputs(spark, c, work_dir(spark, "synced"), export_files=False)
    return sync_folder(export.pqr_text(c.pqr), folder)


def solver_rerun_list(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_RERUN_SINCE) -> DataFrame:
    """Which structures' PQR files differ from those of the time ``as_of`` (UTC).

    A structure's text follows from its file, its topology, its radius table and its request.
    Those with the same inputs at both times are converted once, the others for each time.
    """
    now, out = Corpus(spark, tables_dir), work_dir(spark, "rerun")
    then = corpus_as_of(spark, now, as_of)
    convert_inputs(spark, now, f"{out}/now", export_files=False)
    a, b = (inputs_in_force(c).select("structure_id", F.struct("topology_id", "ff_id", "delivered", "revised").alias(name))
            for name, c in (("then", then), ("now", now)))
    write_parquet(a.join(b, "structure_id").select("structure_id", F.col("then").eqNullSafe(F.col("now")).alias("alike")), f"{out}/requested")
    requested = spark.read.parquet(f"{out}/requested")
    alike, other = (requested.filter(c).select("structure_id") for c in ("alike", "NOT alike"))
    before = Corpus.of_frames(spark, itp_lines=then.itp_lines, ff_lines=then.ff_lines,
                              **{name: getattr(then, name).join(other, "structure_id", "left_semi") for name in ("pdb_lines", "manifest")})
    convert_inputs(spark, before, f"{out}/then", export_files=False)
    after = export.pqr_text(now.pqr)
    n = F.count(F.lit(1))
    same = after.join(alike, "structure_id", "left_semi").groupBy("structure_id").agg(
        F.lit("same").alias("status"), n.alias("n_before"), n.alias("n_after"), F.lit(0).cast("bigint").alias("n_changed"))
    return export.changed_files(export.pqr_text(before.pqr), after.join(alike, "structure_id", "left_anti")).unionByName(same)


def inputs_in_force(c: Corpus) -> DataFrame:
    """Each current request with the times of its latest coordinate file (``delivered``) and topology (``revised``)."""
    files = c.pdb_lines.groupBy("structure_id").agg(F.max("received_at").alias("delivered"))
    topologies = c.itp_lines.groupBy("topology_id").agg(F.max("received_at").alias("revised"))
    return c.current.select("structure_id", "topology_id", "ff_id").join(files, "structure_id", "left").join(topologies, "topology_id", "left")


def convert_files(spark: SparkSession, pdb_files: str, itp_files: str, radius_files: str, requests: DataFrame,
                  layout: str = "standard", widths: tuple[int, ...] = st.ATOM_LINE_WIDTHS,
                  out_dir: str | None = None) -> DataFrame:
    """Convert files on disk into PQR files in one call; return their lines.

    A file's id is its name without the extension; ``requests`` says which structure
    goes with which topology and radius table.  ``layout`` names the column layout of
    the coordinate files (see ``operators.structure.LAYOUTS``), ``widths`` the lengths
    that an ATOM line may have, without its line end.
    """
    now = "2000-01-01 00:00:00"  # files on disk have one version each

    def lines(paths: str) -> DataFrame:
        return read_text_files(spark, paths, line_end=None)

    c = Corpus(spark, None, {"pdb_lines": as_pdb_lines(lines(pdb_files), now), "itp_lines": as_itp_lines(lines(itp_files), now),
                             "ff_lines": as_ff_lines(lines(radius_files)), "manifest": requests}, layout, widths)
    out = _out(spark, out_dir, "converted-files")
    c.materialize(f"{out}/lines", "pdb_lines", "itp_lines", "ff_lines")
    convert_inputs(spark, c, out)
    return export.pqr_text(c.pqr)


def _converted(spark: SparkSession, tables_dir: str) -> Corpus:
    """The corpus with its PQR table converted and stored (no text export)."""
    c, _ = convert_corpus(spark, tables_dir, export_files=False)
    return c


def structure_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _converted(spark, tables_dir)
    return quality.structure_status(c.current, c.pqr, c.issues)


def structure_net_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.structure_net_charge(_converted(spark, tables_dir).pqr)


def structure_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.structure_extents(_converted(spark, tables_dir).pqr)


def residue_charge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.residue_charge_summary(_converted(spark, tables_dir).pqr)


def topology_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _converted(spark, tables_dir)
    return reports.topology_usage(c.current, c.pqr, c.itp_lines)
