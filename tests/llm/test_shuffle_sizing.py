import pytest

from milepost.llm import queries
from milepost.session import SHUFFLE_PARTITIONS


class OperatorReached(Exception):
    """Raised by a stubbed operator to abort the job and report the active shuffle partition count."""


@pytest.fixture
def unsized(spark):
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    yield spark
    spark.conf.set(SHUFFLE_PARTITIONS, configured_partitions)


@pytest.mark.parametrize(
    ("job", "operator"),
    [
        (queries.embedding_near_duplicates, "near_duplicate_vectors"),
        (queries.benchmark_contamination, "contamination"),
        (queries.repeated_passages, "remove_repeated_passages"),
        (queries.shingle_components, "similar_documents"),
        (queries.secret_findings, "SecretLedger.findings"),
        (queries.stored_token_ids, "write_token_store"),
        (queries.archived_pages, "write_archives"),
    ],
)
def test_shuffle_partitions_scale_with_input_table_size(
    unsized, sample_dir, monkeypatch, job, operator
):
    def abort_job(*args, **kwargs):
        raise OperatorReached(unsized.conf.get(SHUFFLE_PARTITIONS))

    monkeypatch.setattr(f"milepost.llm.queries.{operator}", abort_job)
    monkeypatch.setattr("milepost.files.FileSystem.size", lambda self, path: 32 << 30)
    with pytest.raises(OperatorReached, match="^3072$"):
        job(unsized, sample_dir)
    assert unsized.conf.get(SHUFFLE_PARTITIONS, None) is None
