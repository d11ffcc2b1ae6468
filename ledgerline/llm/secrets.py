"""Credentials in texts, with false positives removed by a random forest.

A pattern finds candidates: values of any length assigned to a name such as
"password", passwords in URLs and connection strings, and long unbroken runs of
the characters that keys and tokens are made of.  Most of them are harmless:
plain words, numbers, checksums, paths, identifiers.  A forest trained on labelled findings tells them apart by
length, changes between kinds of characters, how much of the candidate is
dictionary words, whether it stands in a path, and the words next to it.
Everything runs as Spark SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY = ("the and for with from this that have user name file path image index page post home main test data node "
              "class type item list size view edit open close start stop time date year month version build release "
              "config module package component service server client request response error message event account "
              "order product price total report summary daily archive public static assets content upload download").split()
SECRET_WORDS = "password|passwd|pwd|secret|token|api.?key|access.?key|auth|bearer|credential|private|aws"
HARMLESS_WORDS = "commit|sha|md5|checksum|digest|etag|uuid|guid|revision|hash|card|phone|isbn|order|serial|version"
#: A name with a secret word and what stands between it and its value.
NAMED = rf"(?i:{SECRET_WORDS})[\w.\-]{{0,30}}+[\"'\]]{{0,2}}+[ \t]*+(?:=>|:=|[:=>])[ \t]*+(?i:(?:bearer|basic)[ \t]++)?+[\"']?+"
VALUE = r"(?<=\")[^\"\n]+|(?<=')[^'\n]+|(?<![\"'])[^\s\"',;&<>]+"
#: A user name and its colon, before a password and the host.
LOGIN = r"(?<![\w.%+\-])[\w.%+\-]{0,64}+:"
RUN = r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+={0,2}"
#: A password before the host, of the length and characters that addresses hold, so that long texts without spaces take
#: time in proportion to their length.
PASSWORD = r"[^\s/\"<>{}`]{1,256}"
#: The text since the last candidate and the next one: groups 1, 2 and 4 stand before it, 3, 5 or 6 is the candidate.
FOUND = rf"\G((?s:.)*?)(?:({NAMED})({VALUE})|({LOGIN})({PASSWORD})@(?=\w|\z)|({RUN}))"


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, nth, before, candidate`` for every candidate of every text, in text order."""
    found = docs.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))).alias("nth", "found"))
    # no candidate holds a line break, so one can stand between it and the text before
    parts = F.regexp_replace("found", FOUND + r"(?s:.*)", "$1$2$4\n$3$5$6")
    found = found.select("doc_id", "nth", parts.alias("parts"), F.substring_index(parts, "\n", -1).alias("candidate"))
    before = F.right(F.expr("left(parts, length(parts) - length(candidate) - 1)"), F.lit(40))
    return found.select("doc_id", "nth", F.regexp_extract(before, r"[^\n]*\z", 0).alias("before"), "candidate")


def features(findings: DataFrame) -> tuple[DataFrame, list[str]]:
    """``findings`` with a number for each trait of ``before`` and ``candidate``."""
    text, near = F.col("candidate"), F.lower(F.coalesce("before", F.lit("")))
    size = F.greatest(F.length(text), F.lit(1))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    change = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    traits = {
        "f_length": F.length(text), "f_changes": (F.length(F.regexp_replace(text, change, " ")) - F.length(text)) / size,
        "f_digits": 1 - left("[0-9]") / size, "f_upper": 1 - left("[A-Z]") / size, "f_lower": 1 - left("[a-z]") / size,
        "f_hex": left("[0-9a-f]") == 0, "f_words": 1 - F.length(F.regexp_replace(F.lower(text), "|".join(DICTIONARY), "")) / size,
        "f_separators": 1 - left("[/_-]") / size, "f_symbols": 1 - left("[^A-Za-z0-9/_-]") / size,
        "f_login": near.rlike(r"://[^\s/@]*:$"), "f_slash": text.contains("/"),
        "f_path": near.rlike(r"(https?:|www\.|[/\\.~])\S*$"), "f_assigned": near.rlike("[=:]\\s*[\"']?$"),
        "f_secret_word": near.rlike(f"({SECRET_WORDS})\\W*\\w*\\W*$"),
        "f_harmless_word": near.rlike(f"({HARMLESS_WORDS})\\W*\\w*\\W*$")}
    return findings.withColumns({k: v.cast("double") for k, v in traits.items()}), list(traits)


def train_secret_model(labelled: DataFrame, trees: int = 60, depth: int = 8) -> PipelineModel:
    """Forest trained on labelled findings ``before, candidate, label`` (1: a secret)."""
    rows, names = features(labelled.filter(F.col("label").isNotNull() & F.col("candidate").isNotNull()))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featuresCol="traits", labelCol="label",
                                    predictionCol="predicted", probabilityCol="chance", rawPredictionCol="votes")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="traits"), forest]).fit(
        rows.withColumn("label", F.col("label").cast("double")))


def find_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, nth, candidate_sha256, n_chars, score, is_secret`` for every candidate.

    Candidates are reported by digest, so the result does not spread them.
    NULL and empty texts have none, repeated rows report theirs again, an
    empty table gives no rows, and other columns are ignored.
    """
    rows, _ = features(candidates(docs))
    score = vector_to_array("chance")[1]
    return model.transform(rows).select(
        "doc_id", "nth", F.sha2("candidate", 256).alias("candidate_sha256"), F.length("candidate").alias("n_chars"),
        score.alias("score"), (score >= threshold).alias("is_secret"))
