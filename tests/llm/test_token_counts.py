"""Token counts of flat files that cut documents at any place."""

import numpy as np
import pytest

from staylens.llm.token_counts import document_token_counts


def expected_counts(ids, end_id):
    ends = (np.flatnonzero(ids == end_id) + 1).tolist()
    return [(i, a, b - a) for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False))]


def test_documents_are_stitched_across_files(spark, tmp_path):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 9, size=700).astype("<u2")
    ids[200:420] = 5  # a document longer than several files
    cuts = [0, 1, 90, 90, 250, 300, 340, 500, 699, 700]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        (tmp_path / f"part-{i:03d}").write_bytes(ids[a:b].tobytes())
    assert sorted(map(tuple, document_token_counts(spark, str(tmp_path)).collect())) == expected_counts(ids, 0)


@pytest.mark.parametrize("end_id", [0, 10, 0x0A0A, 0x0A09, 50256])
def test_files_are_read_in_ranges(spark, tmp_path, end_id):
    """Ids of few different bytes, so that end ids also seem to lie between two ids, and line ends anywhere."""
    rng = np.random.default_rng(end_id)
    common = np.array([0, 9, 10, end_id % 256, end_id // 256], "u1")
    files = [rng.choice(common, size=2 * n).astype("u1").view("<u2") for n in (9000, 1, 4001)]
    files[1][0] = 0x0A0A
    files.append(np.concatenate([np.frombuffer(b"\xef\xbb\xbf\x01", "<u2"), files[0][:3000]]))  # like a byte order mark
    for i, ids in enumerate(files):
        (tmp_path / f"part-{i}").write_bytes(ids.tobytes())
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1501")
    try:
        found = sorted(map(tuple, document_token_counts(spark, str(tmp_path), end_id).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert found == expected_counts(np.concatenate(files), end_id)


def test_empty_file(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"")
    assert document_token_counts(spark, str(tmp_path)).count() == 0
