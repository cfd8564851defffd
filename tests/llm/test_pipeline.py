"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import random
import string

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casemart.llm.queries import BENCHMARK, DOCUMENTS
from casemart.sources.dataset import read_table, table_path
from tests.llm.support import apply_random_edits, random_text, with_conflicting_columns
from tests.support import make_arrow_table, make_df, sample_data_dir, collect_sorted


def write_input_tables(data_dir, document_rows, benchmark_rows):
    for table, rows in ((DOCUMENTS, document_rows), (BENCHMARK, benchmark_rows)):
        records = [dict(zip(table.columns, row)) for row in rows]
        pq.write_table(
            make_arrow_table(table, records), table_path(str(data_dir), table)
        )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_resumes_after_interrupt(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = {n: f"{random_text(rng, 80)}\n\n{random_text(rng, 60)} " for n in range(10)}
    benchmark_text = random_text(rng, 30)
    unique_text = random_text(rng, 70)
    texts |= {
        10: None,
        11: "",
        12: "1 2 3",
        13: texts[0],
        14: apply_random_edits(rng, texts[1], 1),
    }
    texts |= {
        15: f"{unique_text}\n{texts[2].split('\n')[-1]}",
        16: texts[3].split("\n")[0],
    }
    texts |= {
        17: f"{random_text(rng, 99)} {benchmark_text}",
        18: random_text(rng, 50_000),
        None: random_text(rng, 20),
    }
    rows = [(n, text, "en", None, len(text or "")) for n, text in texts.items()]
    rows += [rows[4], (19, random_text(rng, 20), None, "src1", None)]
    data_dir = write_input_tables(tmp_path, rows, [(1, benchmark_text)])
    workspace = tmp_path / "workspace"

    def interrupt(*_):
        raise KeyboardInterrupt

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("stop", interrupt)])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, data_dir, str(workspace))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("done", interrupt), ("done", interrupt), *stages[2:]],
    )
    mixture = corpus_pipeline.run(spark, data_dir, str(workspace))

    expected_ids = {*texts, 19}
    for (name, _), dropped_ids in zip(stages, [{10, 11, 12}, {13, 14}, {16}, {17}]):
        (path,) = workspace.glob(f"{name}-*")
        output, expected_ids = pq.read_table(path), expected_ids - dropped_ids
        assert output.column_names == DOCUMENTS.columns
        assert set(output["doc_id"].to_pylist()) == expected_ids

    changed = [
        (15, unique_text, "en", None, len(unique_text)),
        (19, rows[-1][1], "en", "src1", None),
    ]
    unchanged = {row for row in rows if row[0] in expected_ids - {15, 19}}
    assert output.num_rows == len(expected_ids) and set(collect_sorted(output)) == {
        *unchanged,
        *changed,
    }
    assert set(collect_sorted(mixture, *DOCUMENTS.columns)) <= set(
        collect_sorted(output)
    )
    assert collect_sorted(mixture.filter("doc_id = 19"), "epoch") == [(0,), (1,), (2,)]


def test_language_filter_drops_unknown_languages_and_keeps_known_ones(spark):
    # Synthetic sentences in languages absent from the sample, plus random letters.
    unknown_language_texts = [
        "Утром над рекой стоял густой туман, и лодки не выходили из гавани до полудня.",
        "清晨河面上起了大雾，渔船一直到中午才离开港口。",
        "في الصباح غطى الضباب الكثيف النهر ولم تغادر القوارب الميناء حتى الظهر.",
        "Aamulla joen yllä oli sakea sumu, eivätkä veneet lähteneet satamasta ennen puoltapäivää.",
        "".join(random.Random(0).choices(string.ascii_lowercase + "    ", k=400)),
    ]
    data_dir = sample_data_dir("sf0.01")
    sample_docs = read_table(spark, data_dir, DOCUMENTS)
    docs = sample_docs.union(
        make_df(
            spark,
            DOCUMENTS,
            [{"doc_id": -1, "text": text} for text in unknown_language_texts],
        )
    )
    retained = collect_sorted(
        corpus_pipeline.identify_language(spark, docs, data_dir), "doc_id", "lang"
    )
    assert len({lang for _, lang in retained}) >= 3
    assert min(retained)[0] >= 0 and len(retained) >= 0.99 * sample_docs.count()


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b", None, None, None)]], ids=["empty", "unlabelled"]
)
def test_stages_ignore_extra_columns(spark, tmp_path, rows):
    data_dir = write_input_tables(tmp_path, [], [])
    conflicting_columns = (
        "score",
        "lang_pred",
        "n_words",
        "kept_text",
        "contaminated",
        "domain",
        "epoch",
    )
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS.ddl, rows), *conflicting_columns
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert collect_sorted(stage(spark, docs, data_dir)) == rows
    assert (
        collect_sorted(
            corpus_pipeline.mix_sources(spark, docs, data_dir), *DOCUMENTS.columns
        )
        == rows
    )
