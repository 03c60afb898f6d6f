"""Operations for preparing training data: deduplication, packing, mixing,
scoring, anonymising, sharding, search, language and license detection."""
