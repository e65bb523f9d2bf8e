"""Replace personal data in texts by surrogates that look alike.

An entity keeps one surrogate wherever it occurs, two entities never share one,
and no surrogate equals an entity that the texts really have.  Surrogates follow
from a secret key, so a later run with the same key gives the same ones unless a
new entity collides.  They keep their type and format: digits stay digits, names
keep gender, script and number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import join_rows, let, stored

MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Sr|Don|Господин|Г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Doña|Госпожа|Г-жа"

#: Phone numbers: with a country code in any grouping; then as written within countries.
PHONES = (
    r"(?<!\+)\+[1-9](?:[ ./-]{0,2}\(?\d\)?){7,16}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3}[ .-]\d{4}",
    r"0\d(?:[ .-]\d{2}){4}",  # France: 06 12 34 56 78
    r"(?:\(0\d{1,4}\)|0\d{1,4})(?: ?[/-] ?| )(?:\d{6,8}|\d{3,4}[ -]\d{3,5})",  # Germany, Britain: 030 12345678, 020 7946 0958
    r"[6-9]\d{2} (?:\d{3} (?!000)\d{3}|\d{2} \d{2} \d{2})",  # Spain: 612 345 678
    r"8 ?\(?\d{3}\)?[ -]\d{3}[ -]\d{2}[ -]\d{2}",  # Russia: 8 (912) 345-67-89
)

#: The country code of an international number.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Each kind of personal data and the expression that finds it; earlier kinds win.
KINDS = (
    ("email", r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    ("ip", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"),
    ("card", r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    ("phone", rf"(?<![\w.])(?:{'|'.join(PHONES)})(?![\w-])"),
    ("national_id", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    ("name", rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+){{0,2}}"),
)

#: So many times a surrogate is tried in the length of the original before it may grow.
SAME_LENGTH = 5

#: Given names by gender, and syllables of family names, for each script.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Helena Irene Julia Laura Lena Maria Marta Nora Olivia Rosa Sara Sofia".split(),
    ("latin", "m"): "Adam Albert Bruno Daniel David Felix Hugo Jonas Leon Lucas Martin Oscar Paul Robert Simon Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Лидия Мария Нина Ольга Полина Раиса София".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Роман".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te".split(),
    "cyrillic": "ба бе бо да де до ва ве га го ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те".split(),
}


def _chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _kind(entity: Column) -> Column:
    """The first kind whose expression the whole entity fits."""
    return F.coalesce(*[F.when(F.regexp_extract(entity, f"^(?:{p})$", 0) != "", F.lit(k)) for k, p in KINDS])


def _identity(entity: Column, kind: Column) -> Column:
    """What mentions of one entity have in common: lower case, or bare digits without a country code."""
    return F.when(kind == "email", F.lower(entity)).when(kind == "ip", entity) \
        .when(kind == "name", F.regexp_replace(entity, r"^([^ .]+)\.", "$1")) \
        .otherwise(F.regexp_replace(entity, rf"{COUNTRY}|\D", ""))


def _numbers(identity: Column, kind: Column, attempt: int, key: str) -> Column:
    """128 keyed numbers from 0 to 255 for an entity and an attempt."""
    seed = F.concat_ws("|", F.lit(key), kind, identity, F.lit(attempt))
    return let(F.concat(*[F.sha2(F.concat(seed, F.lit(f"|{i}")), 256) for i in range(4)]), lambda hexes: F.transform(
        F.sequence(F.lit(0), F.lit(127)), lambda i: F.conv(F.substring(hexes, 2 * i + 1, F.lit(2)), 16, 10).cast("int")))


def _pick(values: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), number % len(values))


def _parts(identity: Column, kind: Column) -> Column:
    """The entities that a mention is made of: for a name, its given names and its family name.

    So people keep their family name whether or not a text gives their first name too.
    """
    words = F.split(identity, " ")
    given = F.when(words[0].rlike(f"^(?:{MALE_TITLES})$"), "given_m").otherwise("given_f")
    names = F.transform(F.slice(words, F.lit(2), F.size(words) - 1), lambda word, i: F.struct(
        F.when(i == F.size(words) - 2, "family").otherwise(given).alias("kind"), word.alias("identity")))
    return F.when(kind == "name", names).otherwise(F.array(F.struct(kind.alias("kind"), identity.alias("identity"))))


def _name(identity: Column, kind: Column, numbers: Column, attempt: int) -> Column:
    """A given name of the same gender, doubled if need be, or an invented family name; in the same script."""

    def choose(make) -> Column:
        return F.when(identity.rlike(r"\p{IsCyrillic}"), make("cyrillic")).otherwise(make("latin"))

    def given(gender: str) -> Column:
        return F.concat_ws("-", *[choose(lambda s, i=i: _pick(GIVEN[s, gender], numbers[i])) for i in range(1 + attempt)])

    family = F.initcap(F.concat(*[choose(lambda s, i=i: _pick(SYLLABLES[s], numbers[i])) for i in range(3 + attempt)]))
    return F.when(kind == "given_m", given("m")).when(kind == "given_f", given("f")).otherwise(family)


def _surrogate(identity: Column, kind: Column, attempt: int, n: Column) -> Column:
    vowels, others = list("aeiou"), list("bcdfghjklmnpqrstvwxyz")
    # The last label of an address stays, and so do all signs.
    fixed = F.length(identity) - F.length(F.regexp_extract(identity, r"\.[a-z]+$", 0))
    alike = F.concat_ws("", F.transform(_chars(identity), lambda c, i: F.when(i >= fixed, c)
                        .when(c.rlike("[0-9]"), (n[i % 128] % 10).cast("string"))
                        .when(c.rlike("[aeiou]"), _pick(vowels, n[i % 128]))
                        .when(c.rlike("[a-z]"), _pick(others, n[i % 128])).otherwise(c)))
    digits = F.concat_ws("", F.transform(_chars(identity), lambda c, i: F.when((i == 0) & (c != "0"), n[i] % 9 + 1)
                                         .otherwise(n[i % 128] % 10).cast("string")))
    octets = F.concat_ws(".", *[(n[i] % 254 + 1).cast("string") for i in range(4)])
    # Where few texts of a shape are free, later attempts are longer by a letter or digit each.
    more = range(100, 100 + max(attempt - SAME_LENGTH, 0))
    letters, figures = [_pick(others, n[i]) for i in more], [(n[i] % 10).cast("string") for i in more]
    return F.when(kind == "email", F.concat(*letters, alike)).when(kind == "ip", octets) \
        .when(kind.isin("given_m", "given_f", "family"), _name(identity, kind, n, attempt)).otherwise(F.concat(digits, *figures))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(``kind``, ``identity``, ``surrogate``) for distinct entities, all different.

    Entities whose surrogate is taken, or is the identity of a real entity, try
    again with new keyed numbers until none is left.
    """
    kind, identity = F.col("kind"), F.col("identity")
    real = entities.select("kind", F.col("identity").alias("surrogate"))
    open_, done, attempt = entities.select("kind", "identity"), None, 0
    while True:
        tried = stored(open_.select("kind", "identity", let(
            _numbers(identity, kind, attempt, key), lambda n: _surrogate(identity, kind, attempt, n)).alias("surrogate")), "surrogates")
        free = tried.join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done, ["kind", "surrogate"], "left_anti")
        won = stored(free.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")), "surrogates-kept")
        done = won if done is None else done.unionByName(won)
        open_ = tried.join(won, ["kind", "identity"], "left_anti").select("kind", "identity")
        if open_.isEmpty():
            return done.select("kind", "identity", "surrogate")
        attempt += 1


def _in_format(mention: Column, kind: Column, parts: Column) -> Column:
    """The surrogates of the mention's parts written as the mention is: its title, its signs, its upper case."""
    surrogate = parts[0]
    country = F.regexp_extract(mention, COUNTRY, 0)
    filled = F.aggregate(_chars(F.regexp_replace(mention, COUNTRY, "")), F.struct(F.lit(1).alias("i"), F.lit("").alias("out")), lambda acc, c: F.when(
        c.rlike("[0-9]"), F.struct((acc["i"] + 1).alias("i"), F.concat(acc["out"], F.substring(surrogate, acc["i"], F.lit(1))).alias("out")))
        .otherwise(F.struct(acc["i"].alias("i"), F.concat(acc["out"], c).alias("out"))), lambda acc: F.concat(country, acc["out"], F.substring(surrogate, acc["i"], F.length(surrogate))))
    cased = F.concat_ws("", F.zip_with(_chars(mention), _chars(surrogate),
                                       lambda m, s: F.when(m.rlike("[A-Z]"), F.upper(s)).otherwise(s)))
    titled = F.concat_ws(" ", F.split(mention, " ")[0], F.array_join(parts, " "))
    return F.when(kind == "email", cased).when(kind == "ip", surrogate).when(kind == "name", titled).otherwise(filled)


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """Every document with its personal data replaced.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``text`` and ``n_replaced``, the mentions replaced.
    Null texts stay null.  The texts are searched once; only those with personal data are shuffled.
    """
    pattern = "|".join(f"(?:{p})" for _, p in KINDS)
    searched = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.array().cast("array<string>")).alias("mentions")), "private")
    affected = searched.filter("size(mentions) > 0").withColumn("row", F.xxhash64("text"))
    mentions = affected.select("doc_id", "row", F.explode(F.array_distinct("mentions")).alias("mention")).distinct() \
        .withColumn("kind", _kind(F.col("mention"))).withColumn("identity", _identity(F.col("mention"), F.col("kind")))
    parts = stored(mentions.select("doc_id", "row", "mention", F.col("kind").alias("type"), F.posexplode(_parts(F.col("identity"), F.col("kind"))).alias("at", "part"))
                   .select("doc_id", "row", "mention", "type", "at", "part.*"), "mentions")
    new = surrogates(parts.select("kind", "identity").distinct(), key)
    whole = parts.join(new, ["kind", "identity"]).groupBy("doc_id", "row", "mention", "type") \
        .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("parts"))
    written = whole.select("doc_id", "row", F.struct("mention", _in_format(F.col("mention"), F.col("type"), F.col("parts")).alias("new")).alias("pair"))
    by_doc = written.groupBy("doc_id", "row").agg(F.map_from_entries(F.collect_list("pair")).alias("new"))
    rebuilt = F.concat_ws("", F.flatten(F.zip_with(
        F.split("text", pattern, -1), "mentions",
        lambda gap, m: F.array(gap, F.coalesce(F.element_at("new", m), F.lit(""))))))
    changed = join_rows(affected, by_doc, ["doc_id", "row"]).select(
        "doc_id", rebuilt.alias("text"), F.size("mentions").cast("long").alias("n_replaced"))
    return searched.filter("size(mentions) = 0").select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")).unionByName(changed)
