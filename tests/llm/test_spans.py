import random
from itertools import groupby

from pyspark.sql import functions as F

from hearthbook.llm.spans import TEXT_BLOCK_SIZE, SPANS_SCHEMA, replace_spans
from tests.support import frame, values


def reference_replace_spans(text: str, spans: list[tuple[int, int]]) -> str:
    runs = groupby(
        enumerate(text),
        lambda indexed_char: any(
            start <= indexed_char[0] < end for start, end in spans
        ),
    )
    return "".join(
        "#" if covered else "".join(char for _, char in run) for covered, run in runs
    )


def test_replaces_spans_at_block_and_text_boundaries(spark):
    rng, rows = random.Random(1), []
    for row_id in range(200):
        text = "".join(
            rng.choices(
                "aé😀\r\n\u2028 ",
                k=rng.choice(
                    [1, TEXT_BLOCK_SIZE, TEXT_BLOCK_SIZE + 1, 3 * TEXT_BLOCK_SIZE]
                ),
            )
        )
        offsets = {
            0,
            1,
            TEXT_BLOCK_SIZE - 1,
            TEXT_BLOCK_SIZE,
            TEXT_BLOCK_SIZE + 1,
            2 * TEXT_BLOCK_SIZE,
            rng.randrange(len(text)),
            len(text),
        }
        valid_offsets = sorted(offset for offset in offsets if offset <= len(text))
        rows.append(
            (
                row_id,
                text,
                [
                    tuple(sorted(rng.sample(valid_offsets, 2)))
                    for _ in range(rng.randrange(4))
                ],
            )
        )
    input_df = frame(spark, f"number int, text string, spans {SPANS_SCHEMA}", rows)
    result_df = input_df.withColumn(
        "text", replace_spans(F.col("text"), F.col("spans"), "#")
    )
    assert values(result_df, "number", "text") == [
        (row_id, reference_replace_spans(*row)) for row_id, *row in rows
    ]
