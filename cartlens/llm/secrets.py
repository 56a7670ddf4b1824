"""Credentials left in documents, told from look-alikes by a random forest.

A candidate is the whole value given to a name like "password", or a run of 16 or more
characters that keys consist of, with a digit in it. Most candidates are harmless: digests of commits, numbers, identifiers, placeholders.
The forest weighs length, changes between kinds of characters, how much of the candidate
is made of dictionary words, the path it comes from, and the words around it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEAR = 40  # characters before and after a candidate that are looked at
MASK = "[secret]"

# Words next to credentials, words next to harmless look-alikes, and parts of paths
# whose findings are seldom live.
KEY_WORDS = ["token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "api key", "access_key", "auth", "credential", "bearer", "private"]
OTHER_WORDS = ["commit", "sha", "md5", "hash", "checksum", "digest", "uuid", "guid", "revision", "etag", "card", "phone", "order", "isbn", "build", "version", "example", "sample"]
# What may follow a key word in a name: "auth_key" and "authKey", but not "author".
NAME = "(?i:" + "|".join(KEY_WORDS) + ")s?(?:[A-Z0-9_-][A-Za-z0-9_-]{0,12})?(?![a-z])"
# A value in quotes goes to the closing one, others to the next white space.
VALUE = (
    r"""(?<=[:=]>?\s{0,3}["'`]?)(?<=""" + NAME + r"""["'`]?\s{0,3}[:=]{1,2}>?\s{0,3}["'`]?)"""
    r"""(?:(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)|[^\s"'`=:>][^\s"'`]*(?<![,;.)]))"""
)
# "=" is padding at the end; what stands before "=" and a value is a name.
KEY = r"""(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_="'-]))?+(?!=\S)"""
# The password in an address, as in "scheme://user:password@host".
IN_ADDRESS = r"[A-Za-z]://[^\s/:@]{0,64}:"
ADDRESS = rf"(?<=:)(?<={IN_ADDRESS})[^\s/@\"'`]++(?=@[A-Za-z0-9\[])"
CANDIDATE = f"{ADDRESS}|{VALUE}|{KEY}"
SAFE_PATHS = ["test", "example", "sample", "fixture", "mock", "docs", "vendor"]
DICTIONARY = [
    "account", "admin", "ample", "application", "change", "class", "client", "code", "config", "content", "count", "data",
    "default", "dummy", "element", "example", "fake", "file", "form", "handler", "here", "image", "index", "insert",
    "item", "list", "manager", "message", "model", "name", "number", "object", "page", "password", "place", "report",
    "request", "response", "secret", "section", "service", "static", "string", "style", "system", "table", "test",
    "text", "time", "title", "token", "update", "user", "value", "version", "view", "width", "your",
]
FEATURES = ["length", "changes", "digits", "upper", "letters_only_runs", "variety", "dictionary", "hex", "key_words", "other_words", "assigned", "safe_path", "symbols", "reference", "in_address"]


def _any(text: Column, words: list[str]) -> Column:
    return text.rlike("|".join(words)).cast("double")


def finding_features(findings: DataFrame) -> DataFrame:
    """``findings`` (candidate, before, after, path) with the forest's features."""
    c, size = F.col("candidate"), F.length("candidate").cast("double")
    share = lambda pattern: (size - F.length(F.regexp_replace(c, pattern, ""))) / size
    lower, before = F.lower(c), F.lower(F.coalesce("before", F.lit("")))
    around = F.concat_ws(" ", before, F.lower(F.coalesce("after", F.lit(""))))
    columns = {
        "length": F.least(size, F.lit(200.0)),
        "changes": F.regexp_count(c, F.lit("[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])")) / size,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "letters_only_runs": share("[A-Za-z]{5,}"),
        "variety": F.size(F.array_distinct(F.split(c, ""))) / F.least(size, F.lit(40.0)),
        "dictionary": (size - F.length(F.regexp_replace(lower, "|".join(DICTIONARY), ""))) / size,
        "hex": c.rlike("^[0-9a-f]+$|^[0-9A-F]+$").cast("double"),
        "key_words": F.coalesce("before", F.lit("")).rlike(NAME).cast("double"),
        "other_words": _any(around, OTHER_WORDS),
        "assigned": before.rlike("[=:]\\s*[\"'`]?$").cast("double"),
        "symbols": share("[^A-Za-z0-9]"),
        "in_address": before.rlike(IN_ADDRESS + "$").cast("double"),
        "reference": c.rlike(r"^[$<{%]|[(\[]|\s|^[A-Za-z_]+(\.[A-Za-z_]+)+$").cast("double"),
        "safe_path": _any(F.lower(F.coalesce("path", F.lit(""))), SAFE_PATHS),
    }
    return findings.withColumns(columns)


def labelled_findings(spark: SparkSession, rows: int = 10_000) -> DataFrame:
    """Findings with a label (1: a credential) to train on, as reviewers would have left
    them. All values are made up from hashes of the row number; none is a real credential."""
    pick = lambda name, options: F.element_at(
        F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(name)), F.lit(len(options))) + 1).cast("int")
    )
    code = lambda name: F.sha2(F.concat_ws("-", F.col("id"), F.lit(name)), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(code("mixed"))), "[+/=]", "")
    number = F.regexp_replace(code("number"), "[a-f]", "")
    word = lambda name: pick(name, DICTIONARY)
    uuid = F.regexp_replace(code("uuid"), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
    size = F.element_at(F.array(*map(F.lit, (20, 24, 32, 36, 40, 43))), (F.pmod(F.xxhash64("id"), F.lit(6)) + 1).cast("int"))
    token = F.when(F.pmod(F.xxhash64("id", F.lit("kind")), F.lit(2)) == 0, code("hex")).otherwise(mixed)
    key = F.concat(pick("lead", ["the ", "", "my_", "const ", "x-"]), pick("key", KEY_WORDS), pick("sign", [' = "', ": ", "=", " ", "='", '": "']))
    other = F.concat(pick("lead", ["the ", "", "see ", "at "]), pick("other", OTHER_WORDS), pick("sign", [" ", ": ", " = ", "/"]))
    prose = F.concat(word("a"), F.lit(" "), word("b"), F.lit(" "))
    words = F.concat(word("a"), F.lit("_"), word("b"), F.initcap(word("c")), word("d"), F.pmod("id", F.lit(90)).cast("string"))
    given = F.concat(pick("lead", ["the ", "", "my_", "DB_", "x-"]), pick("key", KEY_WORDS), pick("given", [' = "', ": ", "=", "='", '": "', ': "']))
    symbol, digits = pick("symbol", ["!", "&", "#", "$", "@", "-", ""]), F.pmod("id", F.lit(97)).cast("string")
    plain = F.concat(word("a"), pick("join", ["", "_", " ", "-", "."]), pick("rest", ["", *DICTIONARY[:12]]))
    reference = F.concat(pick("open", ["${", "<", "get_", "os.environ[", "{{"]), word("a"), pick("close", ["}", ">", "()", "]", "(self)"]))
    variable = F.concat(pick("sigil", ["${", "$", "%{"]), F.upper(F.concat(word("a"), F.lit("_"), word("b"))), pick("end", ["}", ""]))
    address = F.concat(prose, pick("scheme", ["postgres", "https", "mysql", "redis", "amqp"]), F.lit("://"), word("user"), F.lit(":"))
    # a prime number of cases, so that each meets all remainders of the ids used above
    cases = [  # candidate, before, label
        (F.substring(token, F.lit(1), size), key, 1),
        (F.substring(token, F.lit(1), size), key, 1),
        (F.concat(F.lit("ghx_"), F.substring(mixed, 1, 36)), F.when(F.col("id") % 2 == 0, key).otherwise(prose), 1),
        (F.substring(code("sha"), 1, 40), other, 0),
        (F.substring(code("sha"), F.lit(1), size), prose, 0),
        (F.substring(number, 1, 16), F.when(F.col("id") % 3 == 0, other).otherwise(prose), 0),
        (uuid, F.when(F.col("id") % 2 == 0, other).otherwise(prose), 0),
        (words, F.when(F.col("id") % 2 == 0, key).otherwise(prose), 0),
        (F.concat(F.repeat(pick("fill", ["x", "0", "1", "a1"]), 20), F.lit("0")), key, 0),
        (F.concat(F.substring(mixed, F.lit(1), F.pmod("id", F.lit(7)).cast("int") + 5), symbol, F.substring(mixed, 20, 4)), given, 1),
        (F.concat(F.when(F.col("id") % 2 == 0, word("a")).otherwise(F.initcap(word("a"))), digits, symbol, F.substring(mixed, 20, 3)), given, 1),
        (F.concat(*(F.initcap(word(k)) for k in "abcd")), given, 1),
        (plain, given, 0),
        (F.lower(plain), given, 0),
        (reference, given, 0),
        (F.translate(F.substring(code("prose"), F.lit(1), F.pmod("id", F.lit(9)).cast("int") + 2), "0123456789", "ghilmnorst"), given, 0),
        (F.concat(*map(word, "abcd")), given, 1),
        (F.concat(F.substring(mixed, F.lit(1), F.pmod("id", F.lit(9)).cast("int") + 6), symbol), address, 1),
        (F.concat(F.initcap(word("a")), digits, symbol, word("b")), address, 1),
        (pick("usual", ["pass", "password", "secret", "pw", "xxx", "your-password"]), address, 0),
        (reference, address, 0),
        (variable, address, 0),
        (variable, given, 0),
    ]
    chosen = [F.struct(a.alias("candidate"), b.alias("before"), F.lit(float(y)).alias("label")) for a, b, y in cases]
    rows = spark.range(0, rows, 1, 1).select("id", F.element_at(F.array(*chosen), (F.col("id") % len(cases) + 1).cast("int")).alias("f"))
    path = pick("path", ["src/main.py", "app/settings.env", "notes.txt", "", "src/util.js"])
    return rows.select("f.*", F.lit("").alias("after"), path.alias("path"))


def train_forest(findings: DataFrame) -> PipelineModel:
    """A forest for ``findings`` (candidate, before, after, path, label)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=24, maxDepth=7, seed=4)
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])
    return steps.fit(finding_features(findings))


def find_secrets(docs: DataFrame, model: PipelineModel, path: str | None = None) -> DataFrame:
    """``(doc_id, candidate, before, after, path, probability, is_secret)`` for each
    candidate in ``docs`` (doc_id, text, and the column named by ``path`` if given). NULL
    and empty texts have none; a candidate that repeats is listed each time."""
    source = F.col(path).cast("string") if path else F.lit(None).cast("string")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), source.alias("path"))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).where(F.size("found") > 0)
    rows = rows.select("doc_id", "path", "found", F.split("text", CANDIDATE, -1).alias("between"))
    rows = rows.select("doc_id", "path", "between", F.posexplode("found").alias("k", "candidate"))
    findings = rows.select(
        "doc_id",
        "candidate",
        F.expr(f"right(between[k], {NEAR})").alias("before"),
        F.expr(f"left(between[k + 1], {NEAR})").alias("after"),
        "path",
    )
    scored = model.transform(finding_features(findings)).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "candidate", "before", "after", "path", F.col("chance").alias("probability"), (F.col("chance") >= 0.5).alias("is_secret")
    )


def mask_secrets(docs: DataFrame, model: PipelineModel, path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by MASK; all rows and columns stay."""
    secrets = find_secrets(docs, model, path).where("is_secret").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("candidate").alias("_found"))
    longest_first = F.expr("array_sort(_found, (a, b) -> length(b) - length(a))")
    # a short secret can also be part of a longer word, which stays
    quoted = lambda s: F.concat(F.lit("\\Q"), F.replace(s, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = lambda s: F.concat(F.lit("(?<![A-Za-z0-9])"), quoted(s), F.lit("(?![A-Za-z0-9])"))
    masked = F.aggregate(longest_first, F.col("text"), lambda text, s: F.regexp_replace(text, whole(s), F.lit(MASK)))
    rows = docs.join(secrets, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return rows.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)
