"""Document table conventions and column helpers shared by all operators.

A document is a row with an integer `doc_id` and a `text`. Operators preserve all input rows and
columns and add their output columns, which replace input columns of the same name.

Ids may be duplicated or null. Rows with the same id and text count as one document and all receive
the same result. Rows with the same id but different text are separate documents, ordered by text
hash. Null ids are represented by the minimum 64-bit integer and sort first.

Spark does not validate UTF-8, and crawled text is often malformed. Operators read each invalid
sequence as U+FFFD. An all-null column may have any type, since writers that rely on schema
inference cannot determine one.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NULL_ID = -(2**63)


def to_valid_utf8(value: Column) -> Column:
    """Cast a value to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(value.cast("string")), F.lit(""))


def document_text() -> Column:
    """Return the `text` column as a non-null, valid UTF-8 string."""
    return to_valid_utf8(F.col("text"))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return F.split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a non-null (id, variant) struct that serves as the document's join and sort key."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("id"),
        F.xxhash64(document_text(), doc_id.isNull()).alias("variant"),
    )


def find_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return each `id` of `document_key` that occurs in multiple rows, without reading `text`."""
    counts_df = docs.groupBy(document_key()["id"].alias("id")).count()
    return counts_df.filter("count > 1").select("id")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lowercased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    A generator prevents the optimizer from inlining the expression at every use of the new columns.
    """
    struct_col = unique_column_name(df, "fields")
    return _flatten_struct(
        df.withColumn(struct_col, F.explode_outer(F.array(struct))), struct_col
    )


def join_results(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` to `df`, matching its unique `key` column against `join_key`.

    The key is computed before the join, so text used only to derive it is not shuffled.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "fields")
    fields = F.struct(*(column for column in results_df.columns if column != "key"))
    packed_df = results_df.select(F.col("key").alias(key_col), fields.alias(struct_col))
    joined_df = df.withColumn(key_col, join_key).join(packed_df, key_col, "left")
    return _flatten_struct(joined_df.drop(key_col), struct_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
