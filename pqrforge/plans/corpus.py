"""The input corpus of one folder and the tables derived from it.

``Corpus`` reads the four input tables and exposes every derived table as a
lazily built DataFrame, so each job states only what it needs and Catalyst
prunes the rest.  ``materialize`` writes chosen tables to Parquet in a work
folder and swaps in the stored copies, cutting lineage for multi-step jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pqrforge.operators import enrich, forcefield, manifest, quality, structure, topology
from pqrforge.operators.aliases import rename_atoms
from pqrforge.sources.tables import read_table
from pqrforge.sources.writers import write_parquet


class Corpus:
    def __init__(self, spark: SparkSession, tables_dir: str | None,
                 frames: dict[str, DataFrame] | None = None, layout: str = "standard",
                 widths: tuple[int, ...] = structure.ATOM_LINE_WIDTHS, aliases: DataFrame | None = None):
        """``layout`` and ``widths`` describe the coordinate files; ``aliases`` rename their atoms."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames = frames or {}
        self.layout, self.widths, self.aliases = layout, widths, aliases
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def of_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Corpus":
        """A corpus over given DataFrames instead of a folder.

        They may stand for derived tables as well, such as ``atoms``.
        """
        return cls(spark, None, frames)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = self._frames[name] if name in self._frames else build()
        return self._stored[name]

    def materialize(self, path: str, *names: str) -> None:
        """Write the named tables below ``path`` and use the stored copies."""
        for name in names:
            df = getattr(self, name)
            target = f"{path.rstrip('/')}/{name}"
            write_parquet(df, target)
            self._stored[name] = self.spark.read.schema(df.schema).parquet(target)

    def materialize_together(self, path: str, *chains: tuple[str, ...]) -> None:
        """``materialize`` several chains of tables side by side.

        The tables of a chain build on each other, the chains don't; small jobs then
        run while a large one has cores to spare.
        """
        with ThreadPoolExecutor(len(chains)) as pool:
            list(pool.map(lambda names: self.materialize(path, *names), chains))

    # raw inputs ------------------------------------------------------------
    @property
    def pdb_lines(self) -> DataFrame:
        return self._get("pdb_lines", lambda: self._input("pdb_lines"))

    @property
    def itp_lines(self) -> DataFrame:
        return self._get("itp_lines", lambda: self._input("itp_lines"))

    @property
    def ff_lines(self) -> DataFrame:
        return self._get("ff_lines", lambda: self._input("ff_lines"))

    @property
    def manifest(self) -> DataFrame:
        return self._get("manifest", lambda: self._input("manifest"))

    # structures ------------------------------------------------------------
    @property
    def atom_lines(self) -> DataFrame:
        """Numbered atom-record lines of every structure's current file."""
        return self._get("atom_lines", lambda: structure.current_atom_lines(self.pdb_lines))

    @property
    def atoms(self) -> DataFrame:
        """Atoms of current files, with line_no and received_at."""
        def build():
            atoms = structure.parse_atoms(self.atom_lines, ("line_no", "received_at", "line_length"), self.layout)
            return atoms if self.aliases is None else rename_atoms(atoms, self.aliases)
        return self._get("atoms", build)

    @property
    def pdb_issues(self) -> DataFrame:
        return self._get("pdb_issues", lambda: structure.check_parsed_atoms(self.atoms, self.widths))

    # topologies ------------------------------------------------------------
    @property
    def sections(self) -> DataFrame:
        return self._get("sections", lambda: topology.tag_sections(
            topology.latest_version(self.itp_lines)))

    @property
    def top_atoms(self) -> DataFrame:
        return self._get("top_atoms", lambda: topology.topology_atoms(self.sections))

    @property
    def bonds(self) -> DataFrame:
        return self._get("bonds", lambda: topology.topology_bonds(self.sections))

    @property
    def angles(self) -> DataFrame:
        return self._get("angles", lambda: topology.topology_angles(self.sections))

    @property
    def dihedrals(self) -> DataFrame:
        return self._get("dihedrals", lambda: topology.topology_dihedrals(self.sections))

    @property
    def molecules(self) -> DataFrame:
        return self._get("molecules", lambda: topology.topology_molecules(self.sections))

    @property
    def atomtypes(self) -> DataFrame:
        return self._get("atomtypes", lambda: topology.topology_atomtypes(self.sections))

    @property
    def topology_issues(self) -> DataFrame:
        return self._get("topology_issues", lambda: topology.check_topology_headers(self.sections))

    @property
    def templates(self) -> DataFrame:
        return self._get("templates", lambda: enrich.charge_templates(self.top_atoms))

    # radius tables and requests -------------------------------------------
    @property
    def force_field(self) -> DataFrame:
        return self._get("force_field", lambda: forcefield.force_field_table(self.ff_lines))

    @property
    def current(self) -> DataFrame:
        return self._get("current", lambda: manifest.current_manifest(self.manifest))

    # checks and conversion ---------------------------------------------------
    @property
    def alignment_issues(self) -> DataFrame:
        return self._get("alignment_issues", lambda: enrich.check_core_alignment(
            self.atoms, self.top_atoms, self.current))

    @property
    def request_issues(self) -> DataFrame:
        def build():
            pdb_ids = self.pdb_lines.select("structure_id").distinct()
            itp_ids = self.itp_lines.select("topology_id").distinct()
            ff_ids = self.ff_lines.select("ff_id").distinct()
            return quality.request_issues(self.current, self.atoms, self.templates,
                                          pdb_ids, itp_ids, ff_ids)
        return self._get("request_issues", build)

    @property
    def issues(self) -> DataFrame:
        return self._get("issues", lambda: quality.input_issue_report(
            self.pdb_issues, self.topology_issues, self.alignment_issues, self.request_issues))

    @property
    def convertible(self) -> DataFrame:
        """The current requests without issues."""
        return self._get("convertible", lambda: enrich.convertible_requests(
            self.current, quality.blocked_structures(self.issues, self.current)))

    @property
    def charged(self) -> DataFrame:
        """The atoms of convertible structures with charge and radius."""
        return self._get("charged", lambda: enrich.charged_rows(
            self.atoms, self.top_atoms, self.force_field, self.convertible, self.templates))

    @property
    def pqr(self) -> DataFrame:
        return self._get("pqr", lambda: enrich.in_output_order(self.charged))

    def atom_rows(self) -> DataFrame:
        """The atoms table in its published shape (no line_no or received_at)."""
        return self.atoms.select(*structure.ATOM_COLUMNS)


def first_issue(issues: DataFrame) -> bool:
    """True when at least one issue row exists (reads one row at most)."""
    return len(issues.limit(1).collect()) > 0
