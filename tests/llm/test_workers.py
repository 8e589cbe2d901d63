import pyarrow as pa
import pytest

from wattledger.llm.workers import BATCH_BYTES_SETTING, map_batches


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 42), ("1m", 11)])
def test_long_text_batches_respect_default_or_session_byte_limit(
    spark, chosen, most_rows
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    assert (
        max(map_batches(texts_df, get_batch_sizes, "size long").collect()).size
        == most_rows
    )
