"""Secrets in texts: known formats by pattern, others by character models.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token in which the
random model is more likely by a clear log-likelihood ratio is a secret too.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table


class Format(NamedTuple):
    """A pattern and the least length of the given group; matches below it take their place in the text but don't count."""

    kind: str
    pattern: str
    group: int
    min_length: int


FORMATS = (
    Format("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20),
    Format("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Characters of tokens that the Markov models know.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = Format("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
#: Ordinary identifiers, which may end in a short number, and plain numbers.
IDENTIFIER = r"(?<![A-Za-z0-9_])(?:[A-Za-z_]{8,}[0-9]{0,4}|[0-9]{2,})(?![A-Za-z0-9_])"


def _spans(text: Column, kind: Format, order: int) -> Column:
    """Matches of a format as structs (start, order, end, kind, value), in code points.

    The text between matches and the matches alternate, so their lengths add up
    to each match's place.
    """
    pattern = F.lit(kind.pattern)
    pieces = F.zip_with(
        F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                   lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match"))),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)),
        lambda x, value: F.struct(x["gap"].alias("gap"), x["match"].alias("match"), value.alias("value")))
    none = "array<struct<start: int, order: int, end: int, kind: string, value: string>>"

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + x["match"]).alias("end"),
                        F.lit(kind.kind).alias("kind"), x["value"].alias("value"))
        return F.struct((start + x["match"]).alias("at"),
                        F.when(F.length(x["value"]) >= kind.min_length, F.array_append(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    empty = F.array().cast(none)
    found = F.aggregate(F.filter(pieces, lambda x: x["match"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda acc: acc["found"])
    return F.when(text.rlike(kind.pattern), found).otherwise(empty)


def known_spans(text: Column) -> Column:
    """Spans of the known formats in one array."""
    return F.concat(*[_spans(text, f, i) for i, f in enumerate(FORMATS)])


def fit_markov(samples: DataFrame, smoothing: float = 0.5) -> list[float] | None:
    """Log-likelihood ratios of character pairs, random over ordinary, from ``samples`` (value, is_random).

    One number per pair of characters of ALPHABET, at most that many rows reach
    the Spark driver. A pair that neither class has says nothing, whatever the
    sizes of the classes. None if one of the classes has no pair. Rows with a
    null are left out.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = (samples.where("length(value) > 1 and is_random is not null").select("value", "is_random", at.alias("i"))
             .select("is_random", F.expr("substring(value, i, 2)").alias("pair")).where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
             .groupBy("is_random", "pair").count().collect())
    counts = {True: {}, False: {}}
    for r in pairs:
        counts[r.is_random][r.pair] = r["count"]
    if not counts[True] or not counts[False]:
        return None
    size, log = len(ALPHABET), {}
    for label, found in counts.items():
        start = {a: sum(found.get(a + b, 0) for b in ALPHABET) for a in ALPHABET}
        log[label] = [math.log((found.get(a + b, 0) + smoothing) / (start[a] + smoothing * size)) for a in ALPHABET for b in ALPHABET]
    seen = [a + b in counts[True] or a + b in counts[False] for a in ALPHABET for b in ALPHABET]
    return [x - y if known else 0.0 for x, y, known in zip(log[True], log[False], seen)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, random string over ordinary identifier."""
    table, size = F.lit(ratios), len(ALPHABET)
    code = lambda i: F.instr(F.lit(ALPHABET), F.substr(value, i, F.lit(1))) - 1
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                       lambda acc, i: acc + F.coalesce(F.get(table, code(i) * size + code(i + 1)), F.lit(0.0)))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """(value, is_random): random strings, and all ordinary identifiers and numbers of the texts.

    Random ones are values in known secret formats and, since those are mostly
    hexadecimal, the letters and digits of each text's digest in base 64. Null
    texts have no samples; repeated texts give theirs each time.
    """
    text = documents.where("text is not null").select("text")
    labelled = lambda values, is_random: F.transform(values, lambda x: F.struct(x.alias("value"), F.lit(is_random).alias("is_random")))
    secret = F.transform(known_spans(F.col("text")), lambda x: x["value"])
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2("text", 256))), "[^A-Za-z0-9]", "")
    plain = F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))
    return text.select(F.inline(F.concat(labelled(F.array_append(secret, digest), True), labelled(plain, False)))).where("not is_random or length(value) >= 16")


def find_secrets(documents: DataFrame, ratios: list[float] | None, min_ratio: float = 12.0) -> DataFrame:
    """(doc_id, known, random) for every row of ``documents`` (doc_id, text).

    ``known`` has the spans of FORMATS, ``random`` the tokens that the Markov
    models tell from identifiers by ``min_ratio`` and that overlap none of
    these. Spans are structs (start, order, end, kind, value) in code points,
    end exclusive. Without ``ratios`` there are no random ones. A null or empty
    text has no spans. Repeated rows repeat; other columns are ignored.
    """
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("doc_id", "text", known_spans(F.col("text")).alias("known"))
    random = F.array().cast(found.schema["known"].dataType)
    if ratios is not None:
        random = F.filter(_spans(F.col("text"), TOKEN, len(FORMATS)), lambda x: (randomness(x["value"], ratios) >= min_ratio)
                          & ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    return found.select("doc_id", "known", random.alias("random"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start, then by kind."""
    return F.array_join(F.transform(F.sort_array(spans), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus, with models trained on the corpus."""
    documents = read_table(spark, folder, "documents")
    found = find_secrets(documents, fit_markov(labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(f.kind) for f in FORMATS], F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.concat("known", "random")).alias("spans"))
