"""Jobs that turn a raw text collection into training data.

Deduplication (by shingles, by embedding, by repeated passage), filtering
(toxicity, language, addresses, leaked benchmark questions), token counting,
mixing of sources and sharding. Each module holds one operator with a general
interface plus the thin job that applies it to an export folder.
"""
