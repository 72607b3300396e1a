"""End-to-end pipeline test on a synthetic corpus with one case per stage."""

import sentencepiece

import corpus_pipeline
from keelbook.llm.corpus import default_piece_model
from tests.llm.support import generate_text, write_corpus
from tests.support import collect_sorted_rows


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {seed: generate_text(seed, 60 + 10 * seed) for seed in range(60)}
    low_quality_docs = {
        100 + seed: " | ".join(generate_text(100 + seed, 40 + seed).split())
        for seed in range(20)
    }
    benchmark_text = generate_text(500, 30)
    passage = " ".join(clean_docs[9].split()[20:80])
    unique_text = generate_text(501, 70)
    injected_docs = {
        200: clean_docs[5],
        201: clean_docs[59].replace(" ", "\n", 1),
        202: f"{passage} {unique_text}",
    }
    injected_docs[203] = f"{generate_text(502, 70)} {benchmark_text}"
    source = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in (clean_docs | low_quality_docs | injected_docs).items()
        ],
        labels=[
            (doc_id, int(doc_id in clean_docs), 0)
            for doc_id in clean_docs | low_quality_docs
        ],
        benchmark=[(1, benchmark_text)],
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, source), "doc_id", "text", "n_chars", "token_ids"
    )
    expected = clean_docs | {202: unique_text}
    assert actual == [
        (doc_id, text, len(text), tokenizer.encode(text))
        for doc_id, text in expected.items()
    ]
