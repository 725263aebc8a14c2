"""Test that output from failed task attempts does not affect the result."""

import pytest
from pyspark import TaskContext

from carbontally.llm.encoding import Encoding, resolve_tokenizer_path
from carbontally.llm.jobs import BYTE_BPE_FILE
from carbontally.llm.packing import pack_sequences, explode_sequence_pieces
from carbontally.llm.token_files import read_token_files, write_token_files
from carbontally.operators.checkpoints import checkpoint
from tests.llm.documents import make_documents_df, prose


@pytest.fixture(scope="module")
def encodings():
    """Return a normal encoding and one that fails at the end of each task's first attempt."""

    class FailOnceEncoding(Encoding):
        def encode(self, batches):
            yield from super().encode(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test")

    return [
        cls.load(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
        for cls in (Encoding, FailOnceEncoding)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return checkpoint(make_documents_df(spark, [prose(n, 20 + n) for n in range(300)]))


def test_token_files_ignore_shards_from_failed_attempts(
    spark, docs, encodings, tmp_path
):
    contents, orphan_counts = [], []
    for encoding, output_dir in zip(
        encodings, (tmp_path / "sound", tmp_path / "retried")
    ):
        manifest = write_token_files(docs, str(output_dir), encoding)
        orphan_counts.append(len(list(output_dir.glob("*.tokens"))) - manifest.count())
        contents.append(sorted(read_token_files(spark, str(output_dir)).collect()))
    assert orphan_counts[0] == 0 < orphan_counts[1]
    assert len(contents[0]) == 300 and contents[0] == contents[1]


def test_packing_is_deterministic_under_task_retries(docs, encodings):
    baseline, retried = (
        explode_sequence_pieces(
            checkpoint(pack_sequences(docs, encoding, capacity=32))
        ).collect()
        for encoding in encodings
    )
    assert baseline and sorted(baseline) == sorted(retried)
