"""Replace personal data by surrogates of the same kind.

E-mail addresses, phone numbers, IP addresses, card numbers, access tokens and
names after a form of address are detected by patterns. Each gets a surrogate
drawn from a keyed hash of what it denotes, so the same person or account
reads the same everywhere, and nobody without the key can find the original.
A family name and each first name have surrogates of their own, whatever stands
before them. A phone number has the same one with and without its country code.
Surrogates keep the format: digits stay digits, brackets and dashes stay,
letters keep their case and script, first names keep their gender, phone numbers
their country code and the digit that follows it.

All of it is column expressions. Distinct entities whose surrogates would
coincide, or would equal an entity that occurs, draw again until none do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import materialize

#: What may stand between two digits of a phone number.
GAP = r"(?:[ \u00a0\u202f.]| ?[-/\u2013] ?| ?\(|\)[ -]?)?"
CARD = r"(?:\d{4}[ -]?){3}\d{1,7}(?!\w)"
#: Phone numbers: North American ones; any with a country code; those with a
#: leading zero, unless they are dates or cards; and Spanish ones of nine digits.
PHONES = [
    r"(?:\+1[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)",
    r"(?:\+|00(?=[1-9]))\d(?:" + GAP + r"\d){7,14}(?!\w)",
    r"(?<!\d[.,:/-])(?!\d\d[ ./-]\d\d[ ./-](?:19|20)\d\d(?!\d)|" + CARD + r")\(?0[1-9](?:" + GAP
    + r"\d){7,11}(?!\w)",
    r"(?<!\d[ .,:/-])(?:[6-9]\d\d[ -]\d{3}[ -]\d{3}|[89]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}[ -]\d\d[ -]\d\d)"
    r"(?!\w|[ .,-]\d)",
]
#: What stands before the number proper: a country code and the zero of national calls.
#: Codes have one digit (1 and 7), two (those listed) or three.
PHONE_START = (r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d))?"
               r"\D*0?\D*")
#: A name, which may hold capitals, apostrophes and hyphens, or an initial.
NAME = r"(?:\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:['’-]\p{Lu}\p{L}+)*+|\p{Lu}\.(?= \p{Lu}))"
#: Kinds of entities and how they are written, in the order they are tried.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\w+])(?:" + "|".join(PHONES) + ")",
    "card": r"(?<!\w)" + CARD,
    "token": r"(?<!\w)(?:[0-9a-f]{32,64}|(?:AKIA|ghp_|sk-)[0-9A-Za-z]{16,})(?!\w)",
    "name": r"(?<!\p{L})(?:Mrs?|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|господин|госпожа)"
            r"\.?(?: " + NAME + ")++",
}
#: Any of them; a match never starts inside a word, which rules out most places.
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"
#: What a text must contain to hold an entity; these are quick to look for.
SIGNS = ["@", "AKIA", "ghp_", "sk-", "Mr", "Ms", "Miss ", "Herr", "Frau ", "Monsieur", "Madame", "Mme",
         "Señor", "Sr", "господин", "госпожа"]
WOMAN = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа)\b"

#: First names by gender and script, and syllables of made-up family names.
FIRST_NAMES = {
    ("woman", "latin"): "Alma Bruna Celia Dora Edda Flora Gerda Hanna Ines Judith Klara Lena Mona Nora Olga Petra",
    ("man", "latin"): "Anton Bruno Carlo Dario Emil Felix Georg Hugo Ivo Jonas Klaus Leon Mario Nils Oskar Paul",
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Раиса Софья Тамара",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Игорь Кирилл Леонид Максим Никита Олег Павел Роман Семён",
}
SYLLABLES = {"latin": "ba de fi go ku la me ni po ru sa te vi wo ya zu",
             "cyrillic": "ба де фи го ку ла ме ни по ру са те ви во зя жу"}


def _kind(value: Column) -> Column:
    return reduce(lambda other, kind: F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind)
                  .otherwise(other), reversed(PATTERNS), F.lit("name"))


def _parts(hit: Column) -> Column:
    """What a detected entity consists of, as structs `kind, value`: a name of a form
    of address, first names and a family name, anything else of itself."""
    words = F.split(hit, " ")
    name = F.transform(words, lambda w, i: F.struct(
        F.when(i == 0, "title").when(i == F.size(words) - 1, "family")
        .when(hit.rlike(WOMAN), "woman").otherwise("man").alias("kind"), w.alias("value")))
    return F.transform(F.array(_kind(hit)), lambda kind: F.when(kind == "name", name).otherwise(
        F.array(F.struct(kind.alias("kind"), hit.alias("value")))))[0]


def _denoted(value: Column, kind: Column) -> Column:
    """What an entity denotes, however it is written."""
    return F.concat(kind, F.lit(":"), F.when(
        kind == "phone", F.regexp_replace(F.regexp_replace(value, PHONE_START, ""), r"\D", ""))
        .when(kind == "card", F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value)))


def _number(digest: Column, i: Column, below: int) -> Column:
    """The i-th number (from 0) that a hash gives, smaller than `below`."""
    byte = F.substr(digest, (F.pmod(i, F.lit(62)) * 2 + 1).cast("int"), F.lit(4))
    return F.pmod(F.conv(byte, 16, 10).cast("int") + F.floor(i / 62), F.lit(below)).cast("int")


def _pick(choices: str, digest: Column, i: Column) -> Column:
    """A letter of `choices`, or a word if it holds several."""
    if " " in choices:
        return F.element_at(F.split(F.lit(choices), " "), _number(digest, i, choices.count(" ") + 1) + 1)
    return F.substr(F.lit(choices), _number(digest, i, len(choices)) + 1, F.lit(1))


def _same_shape(value: Column, digest: Column, lower: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Digits and letters replaced one by one, everything else kept. The place
    of a character counts digits and letters alone."""
    chars = F.split(value, "")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))

    def add(done: Column, c: Column) -> Column:
        new = (F.when(c.rlike(r"\d"), _number(digest, done["n"], 10).cast("string"))
               .when(c.rlike(r"\p{Lu}"), F.upper(_pick(lower, digest, done["n"])))
               .when(c.rlike(r"\p{L}"), _pick(lower, digest, done["n"])))
        return F.struct(F.concat(done["text"], F.coalesce(new, c)).alias("text"),
                        (done["n"] + F.when(new.isNull(), 0).otherwise(1)).alias("n"))

    return F.aggregate(chars, start, add, lambda done: done["text"])


def _name(d: Column) -> Column:
    """A first or family name in the script of the old one."""

    def by_script(script: str) -> Column:
        def syllables(start: int, stop: Column) -> Column:
            return F.array_join(F.transform(
                F.sequence(F.lit(start), stop), lambda i: _pick(SYLLABLES[script], d["digest"], i)), "")

        first = F.when(d["kind"] == "woman", _pick(FIRST_NAMES["woman", script], d["digest"], F.lit(0))).otherwise(
            _pick(FIRST_NAMES["man", script], d["digest"], F.lit(0)))
        return (F.when(d["kind"] == "family", F.initcap(syllables(2, d["attempt"] + 5)))
                .when(d["attempt"] > 0, F.concat(first, syllables(2, d["attempt"] * 2 + 1))).otherwise(first))

    return F.when(d["value"].rlike(r"\p{IsCyrillic}"), by_script("cyrillic")).otherwise(by_script("latin"))


def surrogates(draws: Column, key: str) -> Column:
    """Surrogates for an array of structs `kind, value, attempt` (draws from 0).
    Later draws of addresses and names are longer, so there is always a free one.

    It works in steps, each on the fields of the one before, which keeps the
    expression small."""
    draws = F.transform(draws, lambda d: F.struct(
        d["value"].alias("value"), d["attempt"].alias("attempt"), d["kind"].alias("kind"),
        F.lower(F.substring_index(d["value"], "@", -1)).alias("domain")))
    draws = F.transform(draws, lambda d: F.struct(
        d["value"].alias("value"), d["attempt"].alias("attempt"), d["kind"].alias("kind"),
        d["domain"].alias("domain"), F.sha2(F.concat_ws("|", F.lit(key), d["domain"]), 512).alias("host"),
        F.sha2(F.concat_ws("|", F.lit(key), d["attempt"].cast("string"), _denoted(d["value"], d["kind"])), 512)
        .alias("digest"),
        F.when(d["kind"] == "phone", F.regexp_extract(d["value"], PHONE_START + r"\d", 0))
        .when(d["kind"] == "token", F.regexp_extract(d["value"], "^(?:AKIA|ghp_|sk-)", 0))
        .otherwise(F.lit("")).alias("prefix")))
    return F.transform(draws, lambda d: F.when(d["kind"] == "title", d["value"])
                       .when(d["kind"] == "email", _email(d))
                       .when(d["kind"] == "ip", F.concat_ws(".", *[
                           _number(d["digest"], F.lit(i), 256).cast("string") for i in (0, 2, 4, 6)]))
                       .when(d["kind"].isin("woman", "man", "family"), _name(d))
                       .when((d["kind"] == "token") & d["value"].rlike("^[0-9a-f]+$"),
                             _same_shape(d["value"], d["digest"], "abcdef"))
                       .otherwise(F.concat(d["prefix"], _same_shape(
                           F.substr(d["value"], F.length(d["prefix"]) + 1), d["digest"]))))


def _email(d: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    more = F.array_join(F.transform(F.sequence(F.lit(0), d["attempt"]), lambda i: F.when(
        i > 0, _pick(letters, d["digest"], i + 40)).otherwise(F.lit(""))), "")
    host = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: _pick(letters, d["host"], i)), "")
    end = F.when(d["domain"].rlike(r"\.(net|org)$"), F.substring_index(d["domain"], ".", -1)).otherwise("com")
    return F.concat(_same_shape(F.substring_index(d["value"], "@", 1), d["digest"]), more, F.lit("@"), host,
                    F.lit(".example."), end)


def redrawn(values: DataFrame, key: str) -> DataFrame:
    """`kind, value, attempt` of the entities that must not take their first draw.

    `values(kind, value)` holds all distinct entities. Of several that would get the
    same surrogate the smallest keeps it; one that equals an entity is not used.
    """
    values = materialize(values.select("kind", "value", _denoted(F.col("value"), F.col("kind")).alias("what")))
    current = materialize(values.groupBy("what").agg(F.min("kind").alias("kind"), F.min("value").alias("value"))
                          .withColumn("attempt", F.lit(0)))
    while True:
        drawn = materialize(current.withColumn("new", surrogates(
            F.array(F.struct("kind", "value", "attempt")), key)[0]))
        drawn = drawn.withColumn("new", _denoted(F.col("new"), F.col("kind")))
        keeper = drawn.groupBy("new").agg(F.min(F.struct("attempt", "what"))["what"].alias("keeper"),
                                          F.count(F.lit(1)).alias("n"))
        taken = current.select(F.col("what").alias("new")).withColumn("real", F.lit(True))
        clash = materialize(keeper.join(taken, "new", "left").where("n > 1 or real")
                            .select("new", F.when(F.col("real").isNull(), F.col("keeper")).alias("keeper")))
        if clash.isEmpty():
            break
        again = F.col("clashes") & ~F.col("what").eqNullSafe(F.col("keeper"))
        current = materialize(
            drawn.join(clash.withColumn("clashes", F.lit(True)), "new", "left")
            .select("what", "kind", "value", (F.col("attempt") + F.when(again, 1).otherwise(0)).alias("attempt")))
    later = current.where("attempt > 0").select("what", "attempt")
    return values.join(later, "what").select("kind", "value", "attempt")


def anonymize(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with every detected entity in `text` replaced by its surrogate,
    and `n_replaced`, their number.

    `key` is a secret: whoever has it can test guesses, and results of one key go
    together. Names are found by the form of address before them. Texts are taken whole. NULL texts stay
    NULL and texts without entities stay as they are, both with n_replaced 0.
    Other columns are kept; one named n_replaced is replaced. Repeated rows get
    equal results.
    """
    names = [c for c in docs.columns if c != "n_replaced"]
    maybe = reduce(lambda a, b: a | b, [F.contains("text", F.lit(x)) for x in SIGNS],
                   F.col("text").rlike("[0-9]"))
    hits = F.when(maybe, F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(
        F.lit([]).cast("array<string>"))
    # The size is tested after grouping, so that patterns are matched once.
    found = materialize(docs.where(maybe).select(F.xxhash64("text").alias("_hash"), hits.alias("hits"))
                        .groupBy("_hash").agg(F.any_value("hits").alias("hits"))
                        .where(F.size("hits") > 0)
                        .select("_hash", F.array_distinct(F.flatten(F.transform("hits", _parts))).alias("parts")))
    parts = found.select("_hash", F.inline("parts")).where("kind <> 'title'")
    later = redrawn(parts.select("kind", "value").distinct(), key)
    # Few texts hold an entity that was drawn again; the stored size of this
    # table decides whether it is broadcast.
    special = materialize(
        parts.join(later, ["kind", "value"]).groupBy("_hash").agg(F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws(":", "kind", "value"), "attempt"))).alias("_attempts")))
    marked = docs.select(*names, hits.alias("_hits"), F.xxhash64("text").alias("_hash")).join(
        special, "_hash", "left").withColumn("_parts", F.transform("_hits", _parts))
    new = surrogates(F.transform(F.flatten("_parts"), lambda p: F.struct(
        p["kind"].alias("kind"), p["value"].alias("value"), F.coalesce(F.element_at(
            "_attempts", F.concat_ws(":", p["kind"], p["value"])), F.lit(0)).alias("attempt"))), key)
    # What stands before each part, and the rest of the text.
    between = F.flatten(F.zip_with(F.split("text", ANY, -1), "_parts", lambda before, parts: F.concat(
        F.array(before), F.array_repeat(F.lit(" "), F.coalesce(F.size(parts), F.lit(1)) - 1))))
    text = F.when(F.size("_hits") > 0, F.array_join(F.zip_with(
        between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(F.col("text"))
    return marked.select(*[text.alias(c) if c == "text" else c for c in names],
                         F.size("_hits").alias("n_replaced"))
