"""Read renaming rules from XML files.

Each ``residue`` element below the root is a rule: ``name`` holds the pattern of the residue
names it fits and ``useresname`` their new name; each ``atom`` element renames the atom
``name`` to ``useatomname``.  Other elements and comments are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RULE = "residue_pattern string, new_residue_name string, atom_renames array<struct<atom_name:string,new_atom_name:string>>"


def _text(element: ElementTree.Element, tag: str) -> str | None:
    """The whole text of the first such child, white space included; None without one."""
    child = element.find(tag)
    return None if child is None else "".join(child.itertext())


def rules_in(document: bytes) -> list[tuple]:
    """The rules of one file, in order; renames that lack either name are left out."""
    rules = []
    for residue in ElementTree.fromstring(document).iterfind("residue"):
        renames = [(_text(atom, "name"), _text(atom, "useatomname")) for atom in residue.iterfind("atom")]
        rules.append((_text(residue, "name"), _text(residue, "useresname"), [r for r in renames if None not in r]))
    return rules


def read_alias_files(spark: SparkSession, paths: str) -> DataFrame:
    """The rules of all files as a table that ``operators.aliases.rename_atoms`` takes.

    ``rule_no`` counts from 1, through the files in the order of their paths: where rules
    disagree, the later one decides.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in files.itertuples(index=False):
                rows = [(path, at, *rule) for at, rule in enumerate(rules_in(content))]
                yield pd.DataFrame(rows, columns=["path", "at", "residue_pattern", "new_residue_name", "atom_renames"])

    found = spark.read.format("binaryFile").load(paths).select("path", "content").mapInPandas(run, f"path string, at int, {RULE}")
    # A rule file is written by hand, so all rules together are few.
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("path", "at")).cast("bigint")
    return found.select(number.alias("rule_no"), "residue_pattern", "new_residue_name", "atom_renames")
