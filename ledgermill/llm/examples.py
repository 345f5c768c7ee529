"""Sample labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct rows of ``labels`` and join in ``text`` on ``doc_id``.

    Rows are selected by a hash of ``doc_id``, so the sample is deterministic. The limit bounds the
    broadcast size, and document text is never shuffled.
    """
    sampled_labels = (
        labels.distinct().orderBy(xxhash64("doc_id"), *labels.columns).limit(limit)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
