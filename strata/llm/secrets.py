"""Find secrets in texts: known formats by pattern, other random strings by character statistics.

Two Markov models give the probability of each character after the one before it, one trained on
random strings and one on ordinary identifiers. A long run of key characters is a secret where the
first model makes it much likelier than the second. Everything is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.spans import masked, match_spans, spelled

#: Kind, pattern, and the least length of which group. Letters of the keywords count in either case.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = [("assign", ASSIGNED, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
#: Runs that the models judge, and the kind they are reported as.
CANDIDATE, RANDOM = "[A-Za-z0-9+/_=-]{20,}", "random"
#: Runs that are plainly ordinary: words in one case, or short numbers, with signs between them, and signs alone.
PLAIN = "^(?=.*[+/_=-])(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})?(?:[+/_=-]++|$))++$"
#: Signs as they follow each other in rulers and the borders of tables.
RULERS = "+---+===+-=-=-___////---//===//++++"
#: The log-likelihood ratio from which a run is a secret: odds of a million to one.
LEAST_RATIO = math.log(1e6)
_ALPHABET = 128
_ADDED = 0.5


def _identifiers(word: Column) -> Column:
    """What ordinary long runs are made of, spelled with a word: names joined by signs, in camel case, in
    capitals and with numbers, dates, and rulers."""
    number = F.pmod(F.xxhash64(word), F.lit(20_000)).cast("int")
    day = F.date_add(F.lit("1980-01-01").cast("date"), number).cast("string")
    joined = [F.concat(F.lit(sign), word, F.lit(sign)) for sign in "_-/"]
    capitals = F.concat(F.lit("_"), F.upper(word), F.lit("_"))
    numbered = F.when(number % 4 == 0, F.concat(word, (number % 997).cast("string"), word)).otherwise("")
    dated = F.concat(F.lit("/"), day, F.element_at(F.array(*map(F.lit, "_-/")), number % 3 + 1))
    return F.array(*joined, F.concat(word, F.initcap(word)), capitals, numbered, dated, F.lit(RULERS))


def labelled_strings(df: DataFrame, text: str = "text") -> DataFrame:
    """Samples (value, random, n: how often) from all distinct texts of a corpus. Random are the values of
    known secret formats and the texts' own digests, in base 64 and 16; ordinary are the texts' long runs
    of words, numbers and signs, and identifiers, dates and rulers made with the texts' words."""
    texts = df.select(F.coalesce(text, F.lit("")).alias("text")).distinct()
    digest = F.sha2("text", 256)
    random = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(g)) for _, p, g, _ in FORMATS), F.array(digest, F.base64(F.unhex(digest))))
    plain = F.filter(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), lambda x: x.rlike(PLAIN))
    words = F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9+/_=-])[A-Za-z]+(?![A-Za-z0-9+/_=-])"), F.lit(0))
    labelled = lambda values, kind: F.transform(values, lambda x: F.struct(x.alias("value"), F.lit(kind).alias("kind")))
    found = texts.select(F.inline(F.concat(labelled(random, "random"), labelled(plain, "plain"), labelled(words, "word"))))
    values = F.when(F.col("kind") == "word", _identifiers(F.col("value"))).otherwise(F.array("value"))
    return found.groupBy("value", "kind").agg(F.count("*").alias("n")).select(F.explode(values).alias("value"), (F.col("kind") == "random").alias("random"), "n")


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c))


def character_ratios(samples: DataFrame) -> list[float]:
    """For each pair of ASCII characters how much likelier (as a logarithm) the second follows the
    first in random strings than in ordinary ones. Trained from rows of value, random and n (how
    often); without samples of a kind its characters are equally likely."""
    codes = samples.where("value rlike '^[\\\\x00-\\\\x7F]{2,}$'").select("random", "n", _codes(F.col("value")).alias("codes"))
    pairs = codes.select("random", "n", F.explode(F.expr("transform(slice(codes, 2, size(codes)), (c, i) -> codes[i] * 128 + c)")).alias("pair"))
    counts = {True: [0] * _ALPHABET**2, False: [0] * _ALPHABET**2}
    for row in pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():  # at most two for each pair of characters
        counts[row["random"]][row["pair"]] = row["n"]
    used = [i for i in range(_ALPHABET) if chr(i).isalnum() or chr(i) in "+/_=-"]
    ratios = [0.0] * _ALPHABET**2
    for a in used:
        total = {k: sum(counts[k][a * _ALPHABET + b] for b in used) + _ADDED * len(used) for k in counts}
        for b in used:
            chance = {k: (counts[k][a * _ALPHABET + b] + _ADDED) / total[k] for k in counts}
            ratios[a * _ALPHABET + b] = math.log(chance[True] / chance[False])
    return ratios


def _ratio(value: Column, table: Column) -> Column:
    """The log-likelihood ratio of a string."""
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))
    step = lambda done, c: F.struct(c.alias("last"), (done["sum"] + F.coalesce(F.get(table, done["last"] * _ALPHABET + c), F.lit(0.0))).alias("sum"))
    return F.aggregate(_codes(value), start, step, lambda x: x["sum"])


def find_secrets(df: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``df`` with base_spans (known formats) and secret_spans (those and random strings that touch
    none of them): arrays of kind, start and end in code points, by start and then kind as listed.

    Null and empty texts have none. Columns with the new names are replaced."""
    order = F.create_map(*(F.lit(x) for i, kind in enumerate([*(f[0] for f in FORMATS), RANDOM]) for x in (kind, i)))
    by_place = lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(order[a["kind"]] - order[b["kind"]]).cast("int")
    body = F.coalesce(text, F.lit(""))
    known = F.concat(*(match_spans(body, pattern, kind, group, least) for kind, pattern, group, least in FORMATS))
    table = F.split(F.lit(",".join(f"{x:.5g}" for x in ratios)), ",").cast("array<double>")

    def strange(span: Column) -> Column:
        value = F.substring(body, span["start"] + 1, span["end"] - span["start"])
        apart = ~F.exists("base_spans", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return apart & (_ratio(value, table) >= LEAST_RATIO)

    based = df.withColumn("base_spans", F.array_sort(known, by_place))
    others = F.filter(match_spans(body, CANDIDATE, RANDOM), strange)
    return based.withColumn("secret_spans", F.array_sort(F.concat("base_spans", others), by_place))


def mask_secrets(df: DataFrame, ratios: list[float], text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mask``; other texts, nulls too, stay as they are."""
    found = find_secrets(df.withColumnsRenamed({c: f"own {c}" for c in ("base_spans", "secret_spans") if c in df.columns and c != text}), ratios, text)
    return found.withColumn(text, masked(F.col(text), F.col("secret_spans"), mask)).drop("base_spans", "secret_spans").withColumnsRenamed(
        {f"own {c}": c for c in ("base_spans", "secret_spans")}).select(df.columns)


__all__ = ["character_ratios", "find_secrets", "labelled_strings", "mask_secrets", "spelled"]
