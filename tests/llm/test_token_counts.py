"""Tests for separator-based token counting, using binary files with known document lengths."""

import numpy as np
import pytest

from skylag.llm.token_counts import count_tokens
from tests.support import session_settings

END = 0x0101


def write(path, lengths, id_type, open_tokens=0, stray=b""):
    """Write a token file and return the expected rows. Token bytes mimic ``END`` if a read is misaligned."""
    ids = [
        token
        for length in lengths
        for token in ([0x0100, 0x0001] * length)[:length] + [END]
    ] + [7] * open_tokens
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(np.array(ids, id_type).tobytes() + stray)
    starts = np.cumsum([0, *(length + 1 for length in lengths)]).tolist()
    terminated_docs = [
        (path.name, i, starts[i], length, True) for i, length in enumerate(lengths)
    ]
    return terminated_docs + [
        (path.name, len(lengths), starts[-1], open_tokens, False)
    ] * bool(open_tokens)


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1 << 22), ("<u2", 4), (">u4", 1000)]
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    expected = write(tmp_path / "a 100%.bin", [0, 0, 3, 3, 4, 9000, 0, 1, 7], id_type)
    expected += write(
        tmp_path / "more" / "b.bin", [5], id_type, open_tokens=11, stray=b"\1"
    )
    expected += write(tmp_path / "c.bin", [], id_type, open_tokens=8) + write(
        tmp_path / "d.bin", [], id_type, stray=b"\1"
    )
    write(tmp_path / "empty.bin", [], id_type)
    write(tmp_path / "_hidden.bin", [1], id_type)
    actual = count_tokens(spark, str(tmp_path), END, id_type, block_tokens).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_reads_directory_through_viewfs_mount_table(spark, tmp_path):
    write(tmp_path / "tokens" / "a.bin", [3, 0, 5], "<u2")
    with session_settings(
        spark, {"fs.viewfs.mounttable.tokens.link./data": tmp_path.as_uri()}
    ):
        actual = (
            count_tokens(spark, "viewfs://tokens/data/tokens", END)
            .orderBy("document")
            .collect()
        )
    assert [row.n_tokens for row in actual] == [3, 0, 5]


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).count() == 0
