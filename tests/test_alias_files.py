"""Renaming rules from XML files."""

import builders as B

from pqrforge.operators.aliases import rename_atoms
from pqrforge.operators.structure import parse_atoms
from pqrforge.sources.alias_files import read_alias_files

RULES = """<?xml version='1.0'?>
<rules>
  <residue><name>C(O.)</name> <!-- any core --><useresname>X$group</useresname>
    <exclude>COX</exclude>
    <atom><name>SI1</name><useatomname>S &amp; I</useatomname></atom><atom><name>O1</name></atom>
    <atom><name> O2</name><useatomname></useatomname></atom></residue>
  <other><name>none</name></other>
  <residue><atom><useatomname>Q</useatomname></atom></residue>
</rules>"""


def test_rules_keep_their_text_and_order(spark, tmp_path):
    (tmp_path / "a.xml").write_text(RULES)
    (tmp_path / "b.xml").write_text("<r><residue><name>LAST</name><useresname/></residue></r>")
    found = [(r.rule_no, r.residue_pattern, r.new_residue_name, [tuple(a) for a in r.atom_renames])
             for r in sorted(read_alias_files(spark, str(tmp_path / "*.xml")).collect())]
    assert found == [(1, "C(O.)", "X$group", [("SI1", "S & I"), (" O2", "")]), (2, None, None, []), (3, "LAST", "", [])]


def test_rules_rename_atoms(spark, tmp_path):
    (tmp_path / "rules.xml").write_text(RULES)
    lines = spark.createDataFrame([("s", 0, 1, B.pdb_line()), ("s", 1, 2, B.pdb_line(res="APT"))], "structure_id string, atom_idx long, line_no long, line string")
    renamed = rename_atoms(parse_atoms(lines), read_alias_files(spark, str(tmp_path)))
    assert sorted((r.atom_idx, r.residue_name, r.atom_name) for r in renamed.collect()) == [(0, "XOR", "S & I"), (1, "APT", "SI1")]
