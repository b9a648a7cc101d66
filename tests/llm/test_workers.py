import os
import time
from pathlib import Path

import pyarrow as pa
import pytest

from tidemark.llm import alignment, packing, workers

TOKENIZERS = Path(os.environ.get("TOKENIZER_DIR", ""))


def _align(documents):
    files = TOKENIZERS / "byte_bpe_50k.json", TOKENIZERS / "piece_bpe_32k.model"
    return alignment.align_documents(documents, files[0].read_text(encoding="utf-8"), files[1].read_bytes())


def _cut(documents):
    return packing.pieces(documents, str(TOKENIZERS / "word_bpe_49k.json"), size=2048, end_id=0)


@pytest.mark.parametrize(("step", "name"), [(_align, "alignment.aligner"), (_cut, "packing.word_table")])
def test_idle_workers_hold_no_tables(spark, step, name):
    def held(batches):
        from tidemark.llm import alignment, packing  # as the worker has them

        module, function = name.split(".")
        size = getattr({"alignment": alignment, "packing": packing}[module], function).cache_info().currsize
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"held": [size]})

    documents = spark.range(64).selectExpr("id as doc_id", "concat('some words ', id) as text")
    assert step(documents).count()
    time.sleep(workers.IDLE + 2)
    assert {row.held for row in spark.range(64).mapInArrow(held, "held long").collect()} == {0}
