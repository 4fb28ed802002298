"""Test the pipeline on injected bad documents, and every corpus query on edge-case and empty tables."""

import base64
import inspect
import zlib
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from nightmart.llm import queries
from nightmart.session import run_in_parallel
from nightmart.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    edited,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_formatted_plan, collect_sorted_rows

INPUT_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Expected leading columns of each query's output schema.
RESULT_SCHEMAS = {
    "license_labels": "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "jaccard_groups": "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    "main_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "document_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    "benchmark_contamination": "doc_id:bigint,contaminated:boolean",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "chat_examples": "conv_id:bigint,perspective:string,part:bigint",
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string",
}
JVM_ONLY_RESULTS = ("license_labels", "source_mix", "document_shards", "url_verdicts")


def write_tables(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        df = table(spark, schema, tables.get(name, []))
        # Deliberately inject synthetic invalid UTF-8 by truncating each emoji to two bytes.
        text_col = "html" if name == "pages" else "text"
        df = df.withColumn(
            text_col, expr(f"replace({text_col}, '😀', string(X'F09F'))")
        )
        with_conflicting_columns(df).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path):
    rng = Random(19)
    benchmark_text = prose(rng, 25)
    shared_passage = prose(rng, 60)
    clean_texts = [prose(rng, 150) for _ in range(60)]
    clean_texts += [f"{prose(rng, 150)}\n{shared_passage}" for _ in range(10)]
    # Synthetic low-quality, duplicate and benchmark-contaminated documents.
    injected_by_stage = {
        "quality_rules": [
            None,
            "",
            "Too short.",
            "Home | News | Shop | " * 20,
            "spam " * 200,
        ],
        "near_duplicates": [
            clean_texts[0],
            edited(rng, clean_texts[1], 2),
            f"Read more\n{clean_texts[2]}",
        ],
        "decontamination": [
            f"{prose(rng, 3_000)} {benchmark_text}",
            f"{benchmark_text}\n{prose(rng, 80)}",
        ],
    }
    texts = [
        *clean_texts,
        *(text for cases in injected_by_stage.values() for text in cases),
    ]
    rows = [
        (i, text, None, ("a", "b", None)[i % 3], None) for i, text in enumerate(texts)
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(0, benchmark_text)]
    )

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = list(range(len(texts)))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        del remaining_ids[
            len(clean_texts) : len(clean_texts) + len(injected_by_stage[name])
        ]
        assert docs_df.columns == input_df.columns
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ] == remaining_ids, name

    result_df = corpus_pipeline.run(spark, data_dir)
    result_rows = result_df.collect()
    assert result_df.columns == [*input_df.columns, "shard", "slot"]
    assert all(row.text == clean_texts[row.doc_id] for row in result_rows)
    assert len({(row.shard, row.slot) for row in result_rows}) == len(result_rows)
    assert {row.shard for row in result_rows} == set(range(8))
    sampled_words, available_words = (
        sum(len(t.split()) for t in corpus)
        for corpus in ([r.text for r in result_rows], clean_texts)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, rel=0.04)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_every_query_preserves_row_count(spark, tmp_path, monkeypatch, texts):
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (i, text, ("en", "de", None)[i % 3]) for i, text in enumerate(texts)
        ],
        benchmark=list(enumerate(texts)),
        pages=[(i, text, text) for i, text in enumerate(texts)],
        conversations=[(i, None, None, text) for i, text in enumerate(texts)],
    )
    bpe_ranks = (
        b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"\n".join(bpe_ranks))
    monkeypatch.setenv("TOKENIZER_DIR", data_dir)

    def check_query(name: str) -> None:
        result_df = getattr(queries, name)(spark, data_dir)
        forbidden_operators = ["Cartesian", "NestedLoop", "BatchEvalPython"]
        if name in JVM_ONLY_RESULTS:
            forbidden_operators += ["Arrow", "Pandas", "Python"]
        assert not [
            operator
            for operator in forbidden_operators
            if operator in get_formatted_plan(result_df)
        ], name
        assert result_df.schema.simpleString().startswith(
            f"struct<{RESULT_SCHEMAS[name]}"
        ), name
        assert materialize(result_df).count() == len(texts), name

    def check_pipeline() -> None:
        assert corpus_pipeline.run(spark, data_dir).isEmpty()

    run_in_parallel(
        spark, check_pipeline, *(partial(check_query, name) for name in RESULT_SCHEMAS)
    )
    encoded_texts = [
        (text or "").encode().replace("😀".encode(), b"\xf0\x9f") for text in texts
    ]
    assert collect_sorted_rows(
        queries.document_shards(spark, data_dir), "doc_id", "size", "text_crc32"
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in enumerate(encoded_texts)
    ]


def test_result_schemas_cover_every_query():
    functions = inspect.getmembers(queries, inspect.isfunction)
    assert {
        name for name, func in functions if func.__module__ == queries.__name__
    } == set(RESULT_SCHEMAS)
