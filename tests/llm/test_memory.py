"""Python processes outlive their tasks, so a task must not leave the memory of its texts with them."""

import re
from pathlib import Path

import pyarrow as pa

from edgeframe.llm.texts import map_batches


def test_a_task_leaves_no_texts_in_memory(spark):
    def held(batches):
        """The MB that this process holds for itself."""
        for batch in batches:
            status = Path("/proc/self/status").read_text()
            yield pa.record_batch({"mb": pa.array([int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10] * batch.num_rows)})

    def work(batches):
        """Makes 150 MB of texts; one made last outlives the task, as cached values do."""
        import sys

        for batch in batches:
            texts = [str(k) * 300 for k in range(100_000)]
            sys.kept_by_test = "x" * 1500
            yield pa.record_batch({"n": pa.array([len(texts)] * batch.num_rows)})

    assert map_batches(spark.range(0, 8, 1, 8), work, "n long").count() == 8
    assert max(r.mb for r in spark.range(0, 8, 1, 8).mapInArrow(held, "mb long").collect()) < 100
