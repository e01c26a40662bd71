"""End-to-end pipeline tests on a small corpus. The low-quality texts and the credential are synthetic."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from hearthbook.llm.pieces import PieceCodec
from hearthbook.llm.queries import read_table
from tests.llm.support import generate_prose
from tests.support import settings, values, write_rows

# These names deliberately collide with the stages' output and intermediate columns.
EXTRA_COLUMNS = ("score", "row", "component_id", "contaminated", "secrets", "clean")


@pytest.fixture(scope="module")
def texts():
    clean_texts = {
        n: "\n".join(generate_prose(10 * n + line, 40) for line in range(1 + n % 4))
        for n in range(40)
    }
    low_quality_texts = {
        100 + n: text.upper().replace(" ", "!! ") for n, text in clean_texts.items()
    }
    special_cases = {
        200: clean_texts[3],
        201: f"{clean_texts[7]} One more.",
        202: f"{generate_prose(-1, 60)} {generate_prose(-2, 20)}",
        203: f"{generate_prose(-3, 60)} password: not-a-real-one {generate_prose(-4, 60)}",
        204: "\n".join(generate_prose(1000 + line, 40) for line in range(2000)),
    }
    return clean_texts | low_quality_texts | special_cases


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    rows = [
        *texts.items(),
        (5, texts[5]),
        (None, generate_prose(-5, 80)),
        (300, None),
        (301, ""),
    ]
    ddl = ", ".join(
        [
            "doc_id long, text string, lang string, n_chars long",
            *[f"{name} string" for name in EXTRA_COLUMNS],
        ]
    )
    tables = {
        "documents": (
            ddl,
            [
                (doc_id, text, None, text and len(text) or 0, *EXTRA_COLUMNS)
                for doc_id, text in rows
            ],
        ),
        "labels": (
            "doc_id long, quality int",
            [(doc_id, int(doc_id < 100)) for doc_id in texts if doc_id < 200],
        ),
        "benchmark": ("item_id long, text string", [(1, generate_prose(-2, 20))]),
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, (ddl, rows) in tables.items():
        schema = StructType.fromDDL(ddl)
        write_rows(
            folder / f"{name}.parquet",
            [dict(zip(schema.names, row)) for row in rows],
            schema,
        )
    return str(folder)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, texts
):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        *read_table(spark, folder, "documents").columns,
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert set(values(result_df, *EXTRA_COLUMNS)) == {EXTRA_COLUMNS}
    redacted = texts[203].replace("not-a-real-one", "[REDACTED]")
    expected = [
        (None, generate_prose(-5, 80)),
        *[(n, texts[n]) for n in range(40)],
        (203, redacted),
        (204, texts[204]),
    ]
    decoded_df = PieceCodec(spark).decode(result_df.drop("text"))
    assert values(decoded_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(spark, read_table(spark, folder, "documents").limit(0), folder).collect()
        == []
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_downstream_stages_preserve_null_and_empty_texts(spark, folder, stage):
    blank_df = read_table(spark, folder, "documents").filter("doc_id >= 300")
    assert values(stage(spark, blank_df, folder).select(blank_df.columns)) == values(
        blank_df
    )


def test_secret_scan_cache_is_shared_across_runs(spark, folder, tmp_path):
    docs = read_table(spark, folder, "documents")
    with settings(spark, {corpus_pipeline.SECRET_SCAN_CACHE_CONF: str(tmp_path)}):
        for max_doc_id in (3, 4):
            corpus_pipeline.redact_secrets(
                spark, docs.filter(f"doc_id <= {max_doc_id}"), folder
            )
    assert spark.read.parquet(str(tmp_path)).count() == 5
