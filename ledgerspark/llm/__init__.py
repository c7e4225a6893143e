"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; `jobs` applies them to the corpus
tables (`documents`, `pages`, `labels`) with production settings.

    boilerplate      -- main text of HTML pages, with repeated site text found by suffix sorting
    repeats          -- passages that occurred earlier in the corpus, byte for byte
    near_duplicates  -- groups of documents with nearly the same word shingles
    winnowing        -- document fingerprints with positions
    mixing           -- systematic sampling of sources to target weights
    outliers         -- robust multivariate outliers of text statistics
    quality          -- document classifier combined with site-level posteriors
    warc             -- dictionary-compressed web archives
    sharding         -- byte-balanced shards by histogram sort
    bpe              -- byte-level BPE encoding and decoding
    conversations    -- cheapest repair of damaged conversations
    alignment        -- tokens of two tokenizers that cover the same bytes
    token_files      -- token-id files with bit planes and an index
"""
