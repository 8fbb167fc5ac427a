"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and the
`run_<name>(spark, data_dir)` job that applies it to the landed tables:
tokenization (`bpe`), quality scoring (`quality`), URL filtering (`urls`),
chat formatting (`chat`), near-duplicate vectors (`vectors`), licence
recognition (`licenses`), near-duplicate texts (`jaccard`), web archives
(`warc`), exact duplicates (`exact`), sequence packing (`packing`), sentencepiece
tokenization (`pieces`), periodic runs (`periodic`) and infilling (`infill`).
"""
