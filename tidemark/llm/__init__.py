"""Operations on text corpora: language, duplicates, licences, personal data, leaks, mixing, scoring."""
