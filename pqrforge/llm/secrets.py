"""Find credentials in texts, with an inverted index of trigrams as the first sieve.

Each rule is a regular expression.  From it follow the trigrams that any match
must contain: a Boolean query such as (tok and oke and ken) or (sec and ...).
The index lists the documents of every such trigram; intersecting its postings
leaves few candidates, and the expression runs on those alone.  Rules without a
mandatory trigram run on all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import join_rows, let, stored


@dataclass(frozen=True)
class Rule:
    """``min_length`` applies to ``group`` of a match; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


#: What counts as a credential, in the order in which spans at one place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"

#: More ways to match than this are not told apart; the text between them is then unknown.
MOST_WAYS = 64


def mandatory_literals(pattern: str) -> list[tuple[str, ...]]:
    """For each way to match ``pattern``, pieces of text that the match contains."""

    def of(items) -> list[tuple[str, ...]]:
        ways = [("",)]
        for op, value in items:
            name, gap = str(op), [("", "")]
            if name == "LITERAL":
                own = [(chr(value),)]
            elif name == "SUBPATTERN":
                own = of(value[3])
            elif name == "BRANCH":
                own = [w for branch in value[1] for w in of(branch)]
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                own = [(chr(v),) for _, v in value]
            elif name == "MAX_REPEAT" and value[0] == value[1] <= 8:
                own = of(list(value[2]) * value[0])
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and str(value[2][0][0]) == "LITERAL":
                own = [("",), *of(value[2])]
            elif name == "MAX_REPEAT" and value[0] > 0:
                own = [(*w, "") for w in of(value[2])]
            else:
                own = gap
            if len(ways) * len(own) > MOST_WAYS:
                own = gap
            ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, own)]
        return ways

    return of(_parser.parse(pattern))


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains whole.

    Empty if some way to match has no mandatory trigram.
    """
    sets = {frozenset(piece[i:i + 3].lower() for piece in way for i in range(len(piece) - 2))
            for way in mandatory_literals(pattern)}
    return set() if frozenset() in sets else {s for s in sets if not any(t < s for t in sets)}


def _row_key() -> list[Column]:
    """Rows with one id and different texts stay apart."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings (``trigram``, ``doc_id``, ``text_hash``) of the given trigrams."""
    present = let(F.lower("text"), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))
    return docs.select(F.explode(present).alias("trigram"), *_row_key())


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``kinds``): documents whose postings fulfil a rule's query."""
    terms = [(f"{rule.kind} {k}", rule.kind, trigram, 1 << bit, (1 << len(wanted)) - 1)
             for rule in rules for k, wanted in enumerate(sorted(map(sorted, trigram_query(rule.pattern))))
             for bit, trigram in enumerate(wanted)]
    query = index.sparkSession.createDataFrame(terms, "clause string, kind string, trigram string, bit long, all_bits long")
    return index.join(F.broadcast(query), "trigram") \
        .groupBy("doc_id", "text_hash", "clause", "kind", "all_bits").agg(F.bit_or("bit").alias("bits")) \
        .filter("bits = all_bits").groupBy("doc_id", "text_hash").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, rank: int) -> Column:
    """All matches of a rule in ``text``, as places counted in characters.

    The lengths of the matches and of the texts between them give the places.
    """
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.length)
    kept = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["between"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        (begin + m["whole"]).alias("end"))
        return F.struct((begin + m["whole"]).alias("at"), F.when(
            m["kept"] >= rule.min_length, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    matches = F.filter(F.arrays_zip(between.alias("between"), whole.alias("whole"), kept.alias("kept")),
                       lambda m: m["whole"].isNotNull())
    return F.aggregate(matches, start, step, lambda acc: acc["spans"])


def _found(rule: Rule, rank: int, wanted: Column) -> Column:
    """The spans of a rule in texts where ``wanted`` holds."""
    return F.when(wanted & F.col("text").rlike(rule.pattern), _spans(rule, rank)).otherwise(F.array().cast(SPANS))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The credentials of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``text_hash`` and ``spans`` (start, rank, kind and
    end in characters, end exclusive), ordered by start, then as ``rules`` lists the
    kinds.  Null and empty texts have no spans.
    """
    ranked = list(enumerate(rules))
    indexed = [(i, r) for i, r in ranked if trigram_query(r.pattern)]
    scanned = [(i, r) for i, r in ranked if not trigram_query(r.pattern)]
    none = F.array().cast(SPANS)
    out = docs.select(*_row_key(), F.concat(none, *[_found(r, i, F.lit(True)) for i, r in scanned]).alias("scanned"))
    if indexed:
        trigrams = sorted({t for _, r in indexed for s in trigram_query(r.pattern) for t in s})
        index = stored(trigram_index(docs, trigrams), "trigram-index")
        likely = join_rows(docs.select(*_row_key(), "text"), stored(candidates(index, [r for _, r in indexed]), "candidates"),
                           ["doc_id", "text_hash"])
        verified = likely.select("doc_id", "text_hash", F.concat(
            none, *[_found(r, i, F.array_contains("kinds", r.kind)) for i, r in indexed]).alias("verified")) \
            .filter("size(verified) > 0").dropDuplicates(["doc_id", "text_hash"])
        out = join_rows(out, verified, ["doc_id", "text_hash"], "left")
    else:
        out = out.withColumn("verified", none)
    return out.select("doc_id", "text_hash", F.array_sort(
        F.concat("scanned", F.coalesce("verified", none))).alias("spans"))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[removed]") -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``mark``; all else as it was.

    Overlapping credentials become one mark.  ``n_chars``, if present, follows the text.
    """
    found = secret_spans(docs, rules).filter("size(spans) > 0").dropDuplicates(["doc_id", "text_hash"]) \
        .select("doc_id", F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans"))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(acc: Column, span: Column) -> Column:
        kept = F.substring("text", acc["at"] + 1, span["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.when(
            span["start"] >= acc["at"], F.concat(acc["text"], kept, F.lit(mark))).otherwise(acc["text"]).alias("text"))

    clean = F.aggregate("_spans", begin, step, lambda acc: F.concat(
        acc["text"], F.substring("text", acc["at"] + 1, F.length("text"))))
    joined = join_rows(docs.withColumn("_text_hash", F.xxhash64("text")), found, ["doc_id", "_text_hash"], "left")
    out = joined.withColumn("text", F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
