import random
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from hearthbook.errors import InputError, NotFoundError
from hearthbook.llm.context_model import MAX_IDS_PER_BLOCK, MAX_ALPHABET
from hearthbook.llm.range_coder import decode_blocks, encode_blocks
from hearthbook.llm.token_files import read_tokens, write_tokens
from hearthbook.sources.files import Location
from tests.llm import plain_tokens
from tests.llm.support import documents, generate_prose, with_conflicting_columns
from tests.support import settings, values

END = 2


def ids_of(text: str | None) -> list[int]:
    return [
        *plain_tokens.byte_level(special_tokens=True)
        .encode(text or "", add_special_tokens=False)
        .ids,
        END,
    ]


def make_token_blocks(alphabet: int) -> list[np.ndarray]:
    rng = np.random.default_rng(alphabet)
    return [
        np.array([alphabet - 1]),
        np.full(700, alphabet - 1),
        np.zeros(16, int),
        rng.integers(alphabet, size=513),
        rng.zipf(1.3, MAX_IDS_PER_BLOCK) % alphabet,
        np.tile(rng.integers(alphabet, size=40), 8),
    ]


def test_encoding_matches_reference_implementation():
    blocks = make_token_blocks(150)
    assert encode_blocks(blocks, 150) == [
        plain_tokens.reference_encode_block(block.tolist(), 150) for block in blocks
    ]


@pytest.mark.parametrize("alphabet", [1, 3, 50_257, MAX_ALPHABET])
def test_blocks_round_trip_regardless_of_batching(alphabet):
    blocks = make_token_blocks(alphabet)
    encoded = encode_blocks(blocks, alphabet)
    assert [ids.tolist() for ids in decode_blocks(encoded[::-1], alphabet)] == [
        ids.tolist() for ids in blocks[::-1]
    ]
    assert encode_blocks(blocks[3:4], alphabet) == encoded[3:4]
    assert decode_blocks(encoded[3:4], alphabet)[0].tolist() == blocks[3].tolist()


def test_each_context_order_compresses_its_own_pattern():
    rng = random.Random(3)
    vocab = rng.sample(range(50_000), 16)
    order0_ids = rng.choices(vocab, k=MAX_IDS_PER_BLOCK)
    order1_ids = vocab * (MAX_IDS_PER_BLOCK // 16)
    # Each bigram occurs once per cycle, so one token of context is uninformative and two determine the next token.
    cycle = [vocab[n] for i in range(16) for j in range(i, 16) for n in sorted({i, j})]
    blocks = [
        np.array(ids)
        for ids in (order0_ids, order1_ids, cycle * (MAX_IDS_PER_BLOCK // len(cycle)))
    ]
    bits_per_token = [
        8 * len(encoded) / MAX_IDS_PER_BLOCK
        for encoded in encode_blocks(blocks, 50_257)
    ]
    assert (
        4 < bits_per_token[0] < 4.5
        and bits_per_token[1] < 0.3
        and bits_per_token[2] < 1
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    blocks = make_token_blocks(999)
    rng = random.Random(4)
    valid, encoded = encode_blocks([blocks[5], blocks[3]], 999)
    # Inject synthetic corruption.
    flipped = [
        encoded[:i] + bytes([encoded[i] ^ 0x10]) + encoded[i + 1 :]
        for i in range(0, len(encoded) - 4, 3)
    ]
    noise = [encoded[:6] + rng.randbytes(40) for _ in range(20)]
    *corrupt, intact = decode_blocks(
        [*flipped, *noise, encoded[:-8], encoded[:-1], encoded[:6], b"", valid], 999
    )
    assert all(ids is None for ids in corrupt) and intact.tolist() == blocks[5].tolist()
    assert decode_blocks([b""], 999) == [None]


@pytest.mark.parametrize("block", [[], [-1], [10], [0] * (MAX_IDS_PER_BLOCK + 1)])
def test_rejects_invalid_blocks(block):
    with pytest.raises(InputError):
        encode_blocks([np.array(block, int)], 10)


def test_stream_is_ordered_by_doc_id_across_shards_and_segments(spark, tmp_path):
    texts = {
        doc_id: generate_prose(doc_id, 60_000 if doc_id == 40 else doc_id % 90)
        for doc_id in range(-20, 300)
    }
    texts[7] = "one<|endoftext|> two"
    location = Location(spark, str(tmp_path))
    shuffled = random.Random(5).sample(list(texts.items()), len(texts))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(documents(spark, shuffled), location, END)
    ids = [*map(ids_of, texts.values())]
    expected = list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert values(read_tokens(location)) == expected
    assert values(read_tokens(location, doc_ids=(35, 45))) == expected[55:66]
    assert values(read_tokens(location, (7, 7), packed=True), "token_ids") == [
        struct.pack("<4I", 505, 50256, 734, END)
    ]
    assert (
        1
        < len(pq.read_table(tmp_path / "shards"))
        < len(pq.read_table(tmp_path / "segments"))
    )


def test_corrupt_block_raises_when_strict_and_nulls_affected_documents_otherwise(
    spark, tmp_path
):
    texts = {doc_id: generate_prose(doc_id, 1000) for doc_id in range(12)}
    location = Location(spark, str(tmp_path))
    write_tokens(documents(spark, texts), location, END)
    (file,) = Path(location.path, "segments").glob("*.parquet")
    (segment,), schema = pq.read_table(file).to_pylist(), pq.read_schema(file)
    # Inject synthetic corruption.
    segment["blocks"][1] = (
        segment["blocks"][1][:100] + b"rust" + segment["blocks"][1][104:]
    )
    pq.write_table(pa.Table.from_pylist([segment], schema), file)
    file.with_name(f".{file.name}.crc").unlink()

    with pytest.raises(PythonException, match="damaged"):
        read_tokens(location).collect()
    for doc_id, start, n_tokens, ids in values(read_tokens(location, strict=False)):
        assert ids == (
            None
            if start < 2 * MAX_IDS_PER_BLOCK and start + n_tokens > MAX_IDS_PER_BLOCK
            else ids_of(texts[doc_id])
        )


def test_handles_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    location = Location(spark, str(tmp_path))
    write_tokens(
        with_conflicting_columns(
            documents(spark, rows[::-1]), "shard", "start", "_origin"
        ),
        location,
        END,
    )
    assert [
        row[1:] for row in values(read_tokens(location), "start", "doc_id", "token_ids")
    ] == [(doc_id, ids_of(text)) for doc_id, text in rows]


def test_empty_table_reads_as_empty_and_missing_success_marker_raises(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    write_tokens(documents(spark, []), location, END)
    assert read_tokens(location).collect() == []
    (tmp_path / "shards" / "_SUCCESS").unlink()
    with pytest.raises(NotFoundError):
        read_tokens(location)
