"""Remove lines that repeat across documents, such as menus, disclaimers and copied paragraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    size,
    transform,
    unhex,
    when,
)

from funnelcast.llm.frames import (
    attach,
    document_key,
    prepare_join_side,
    select_keyed_texts,
    unique_column_name,
    checkpoint_reliably,
)
from funnelcast.llm.text import WHITE_SPACE, ascii_lower, split_lines, index_range


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove repeated lines from each row's ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and ASCII-lowercasing. A normalised line of at least
    ``min_chars`` code points that occurs in ``min_documents`` or more documents is removed everywhere, except, with
    ``keep_first``, from the smallest ``doc_id`` that contains it. Other lines keep their content and order.

    Null or empty text counts as one empty line and is unchanged; text with every line removed becomes empty. Rows that
    share an id count as one document, and all are returned. A row with a null id is not counted and is never the first
    occurrence, but its repeated lines are still removed. Text of any length is processed in full, empty input produces
    empty output, and input columns with the same names as the added ones are overwritten.
    """
    repeated_positions = checkpoint_reliably(
        _find_repeated_line_positions(documents, min_documents, min_chars, keep_first)
    )
    dropped_col = unique_column_name(documents, "dropped")
    lines_col = unique_column_name(documents, "lines")
    rows = attach(
        documents, document_key(), repeated_positions, dropped_col
    ).withColumn(lines_col, split_lines("text"))
    dropped_positions = col(dropped_col)["positions"]
    retained_lines = transform(
        array_except(index_range(size(lines_col)), dropped_positions),
        lambda position: col(lines_col)[position],
    )
    output_columns = {
        "text": when(dropped_positions.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_positions), lit(0)).cast("long"),
    }
    return rows.withColumns(output_columns).drop(dropped_col, lines_col)


def _find_repeated_line_positions(
    documents: DataFrame, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """Return the ``positions`` of the lines to drop from each ``document``. Only 128-bit line hashes are shuffled."""
    line_hashes = checkpoint_reliably(
        select_keyed_texts(documents)
        .select("document", posexplode(split_lines("text")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .where(length("line") >= min_chars)
        .select(
            "document",
            "position",
            unhex(md5(ascii_lower(col("line")))).alias("line_hash"),
        )
    )
    # A distinct count shuffles by line and document first, which avoids skew from lines found in most documents.
    repeated_hashes = checkpoint_reliably(
        line_hashes.groupBy("line_hash")
        .agg(
            count_distinct("document.doc_id").alias("holders"),
            F.min("document.doc_id").alias("first_holder"),
        )
        .where(col("holders") >= min_documents)
        .drop("holders")
    )
    lines_to_drop = line_hashes.join(prepare_join_side(repeated_hashes), "line_hash")
    if keep_first:
        lines_to_drop = lines_to_drop.where(
            ~col("document.doc_id").eqNullSafe(col("first_holder"))
        )
    # Duplicate rows produce the same positions; collect_set bounds each group to one document's line count.
    return lines_to_drop.groupBy("document").agg(
        collect_set("position").alias("positions")
    )
