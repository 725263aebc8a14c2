"""Join quality labels to documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.operators.joins import lookup_join


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labeled 1 (good) or 0 (bad), with the label in a ``quality`` column.

    Null labels and null ids never match. Conflicting labels resolve to the lowest value.
    """
    valid_labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    return lookup_join(
        docs, valid_labels_by_doc.agg(expr("int(min(quality)) AS quality")), ["doc_id"]
    )
