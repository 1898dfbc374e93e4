"""The corpus pipeline from documents to packed sequences."""

from collections import defaultdict

import corpus_pipeline
from tickwise.llm.storage import table


def test_stages_keep_whole_documents(spark, sf001, monkeypatch):
    seen = []

    def watched(name, stage):
        def run(spark, docs, folder):
            seen.append((name, docs))
            return stage(spark, docs, folder)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, sf001).collect()
    names, stages = zip(*seen, strict=True)
    assert names == ("toxicity", "quality rules", "near duplicates", "personal data", "packing")
    columns = table(spark, sf001, "documents").columns
    texts = [{r.doc_id: r.text for r in docs.select("doc_id", "text").collect()} for docs in stages]
    assert all(docs.columns == columns for docs in stages)
    assert all(later.keys() <= earlier.keys() for earlier, later in zip(texts, texts[1:], strict=False))
    assert len(texts[3]) < len(texts[0]) and texts[3].keys() == texts[4].keys()
    assert all(texts[3][i] == t or "<" in t for i, t in texts[4].items())
    toxic = {r.doc_id for r in table(spark, sf001, "labels").where("toxic = 1").collect()} & texts[0].keys()
    assert len(toxic & texts[1].keys()) <= 0.5 * len(toxic)  # there are only about fifty to learn from

    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in packed:
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts[4].keys()
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert all(a.offset + a.length == b.offset for a, b in zip(rows, rows[1:], strict=False))
        assert rows[0].offset == 0 and rows[-1].offset + rows[-1].length <= 2048
