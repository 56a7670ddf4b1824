"""One spelling for each behaviour, category and province, and one row for each event."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.duckdb_sql import CLEAN_CTE
from cartlens.operators.prepare import clean_log
from cartlens.schema import LOG_COLUMNS, LOG_SCHEMA

# Characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _normal_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text columns in composed form without white space around; each distinct value of
    a batch is looked at once."""
    for batch in batches:
        columns = []
        for column in batch.columns:
            if pa.types.is_string(column.type):
                coded = column.dictionary_encode()
                values = [unicodedata.normalize("NFC", v).strip(WHITE_SPACE) for v in coded.dictionary.to_pylist()]
                column = pa.array(values, pa.string()).take(coded.indices)
            columns.append(column)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _folded(text: str):
    """Text with A-Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def conform_log(log: DataFrame) -> DataFrame:
    """The cleaned log with merged spellings and without re-sent events.

    Text is composed (NFC) and trimmed, behaviour codes are lower-cased and provinces
    lose one final 省 or 市 before cleaning. Categories that differ only in the case of
    A-Z take their most frequent spelling, the lowest one of equals. Events that are then
    equal in all columns of the log become one.
    """
    text = log.select(*LOG_COLUMNS).mapInArrow(_normal_text, LOG_SCHEMA)
    clean = clean_log(
        text.withColumns({"behavior": _folded("behavior"), "province": F.regexp_replace("province", r"[省市]\z", "")})
    )
    spellings = clean.groupBy("category").agg(F.count("*").alias("n"))
    usual = spellings.groupBy(_folded("category").alias("folded")).agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "category")).alias("first")
    )
    changes = (
        spellings.withColumn("folded", _folded("category"))
        .join(usual, "folded")
        .where("category != first.category")
        .select("category", F.col("first.category").alias("usual"))
    )
    merged = clean.join(changes, "category", "left").withColumn("category", F.coalesce("usual", "category"))
    return merged.select(*clean.columns).dropDuplicates(LOG_COLUMNS)


_TRIMMED = ", ".join(
    f"trim(nfc_normalize({c}), (SELECT string_agg(chr(x), '') FROM unnest({[ord(s) for s in WHITE_SPACE]}) t(x))) AS {c}"
    for c in ("event_time", "user_id", "item_id", "category", "behavior", "province")
)
_CONFORMED = f"""FROM (
    SELECT * REPLACE (translate(behavior, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS behavior,
                      regexp_replace(province, '[省市]$', '') AS province)
    FROM (SELECT {_TRIMMED}, price, quantity FROM behavior_log))"""

CONFORM_LOG_SQL = CLEAN_CTE.replace("FROM behavior_log", _CONFORMED) + f"""
, spellings AS (SELECT category, translate(category, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS folded,
                       count(*) AS n FROM clean GROUP BY ALL),
usual AS (SELECT DISTINCT ON (folded) folded, category FROM spellings ORDER BY folded, n DESC, category)
SELECT DISTINCT event_time, user_id, item_id, u.category, behavior, province, price, quantity,
       CAST(event_ts AS TIMESTAMP) AS event_ts, event_date, event_hour, pay_amount
FROM clean c JOIN spellings s ON s.category = c.category JOIN usual u ON u.folded = s.folded
"""
