"""Members reach the splitter in batches of bounded size."""

import pyarrow as pa

from tablefeed.plans.load import FeedLoad


class BatchSizes:
    """Stands in for the splitter and tells how large its batches are."""

    def parse(self, members, element_text):
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

        return members.mapInArrow(sizes, "bytes long")


def test_batches_do_not_grow_with_the_input(spark):
    members = spark.range(64, numPartitions=4).selectExpr(
        "'landing/vehicle/20240101' AS landing_dir", "'a.zip' AS archive_path", "id AS member_idx",
        "concat('T', id, '.json') AS member_name", "false AS is_dir", "repeat('x', 1000000) AS content",
    )
    sizes = [r.bytes for r in FeedLoad(spark, members, known=BatchSizes()).parsed.collect()]
    assert sum(sizes) > 64_000_000
    assert max(sizes) < 8_000_000
