"""DuckDB SQL equivalents of the queries in ``texts``."""

from skyalmanac.queries.lines_sql import WHITESPACE_PATTERN, trimmed

_CHARS = r"SELECT file_name, unnest(regexp_extract_all(full_text, '[^\r\n]')) AS char_text FROM text_files"


def _tokenize(separator: str) -> str:
    return f"""
    SELECT file_name, lower(piece) AS word
    FROM (
        SELECT file_name, unnest(regexp_split_to_array(full_text, '[[:punct:]]|{separator}')) AS piece FROM text_files
    )
    WHERE {trimmed("piece")} <> ''
    """


_WORDS = _tokenize(WHITESPACE_PATTERN)
_VOCABULARY_WORDS = _tokenize(r"[ \t\r\n]")


def _top_twenty(
    subquery: str, item_col: str, count_col: str, within: str | None = None
) -> str:
    group_prefix, partition_clause = (
        (f"{within},", f"PARTITION BY {within}") if within else ("", "")
    )
    return f"""
    SELECT {group_prefix} (row_number() OVER ({partition_clause} ORDER BY count(*) DESC, {item_col}))::INTEGER AS list_no,
        {item_col}, count(*) AS {count_col}
    FROM ({subquery})
    GROUP BY {group_prefix} {item_col}
    QUALIFY list_no <= 20
    """


TOTAL_CHARS = f"SELECT count(*) AS char_count FROM ({_CHARS})"
DISTINCT_CHARS = f"SELECT count(DISTINCT char_text) AS distinct_chars FROM ({_CHARS})"
CHAR_FREQUENCY = (
    f"SELECT char_text, count(*) AS occurrences FROM ({_CHARS}) GROUP BY ALL"
)
WORD_FREQUENCY = f"SELECT word, count(*) AS occurrences FROM ({_WORDS}) GROUP BY ALL"
TOP_CHARS = _top_twenty(_CHARS, "char_text", "occurrences")
TOP_WORDS = _top_twenty(_WORDS, "word", "occurrences")
TOP_CHARS_PER_FILE = _top_twenty(_CHARS, "char_text", "occurrences", within="file_name")
TOP_WORDS_PER_FILE = _top_twenty(_WORDS, "word", "occurrences", within="file_name")

TEXT_REPORT = f"""
SELECT file_name, coalesce(chars.n, 0) AS char_count, coalesce(chars.different, 0) AS distinct_chars,
    coalesce(words.n, 0) AS word_count, coalesce(words.different, 0) AS distinct_words,
    char_text AS top_char, word AS top_word
FROM text_files
LEFT JOIN (
    SELECT file_name, count(*) AS n, count(DISTINCT char_text) AS different FROM ({_CHARS}) GROUP BY ALL
) chars USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS n, count(DISTINCT word) AS different FROM ({_WORDS}) GROUP BY ALL
) words USING (file_name)
LEFT JOIN (SELECT file_name, char_text FROM ({TOP_CHARS_PER_FILE}) WHERE list_no = 1) USING (file_name)
LEFT JOIN (SELECT file_name, word FROM ({TOP_WORDS_PER_FILE}) WHERE list_no = 1) USING (file_name)
"""

DOC_VOCABULARY = f"SELECT DISTINCT * FROM ({_VOCABULARY_WORDS})"

IMPORT_LEXICON = f"""
SELECT line_no, lower(f[2]) AS word, lower(f[1]) AS lang
FROM (SELECT line_no, string_split({trimmed("line_text")}, ',') AS f FROM lexicon_lines)
WHERE len(f) = 2
"""

_MATCHES = f"({DOC_VOCABULARY}) JOIN ({IMPORT_LEXICON}) USING (word)"

MATCH_LEXICON = (
    f"SELECT file_name, word, lang, count(*) AS weight FROM {_MATCHES} GROUP BY ALL"
)
LANGUAGE_SCORES = (
    f"SELECT file_name, lang, count(*) AS score FROM {_MATCHES} GROUP BY ALL"
)

DETECT_LANGUAGE = f"""
SELECT * FROM ({LANGUAGE_SCORES}) QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY score DESC, lang) = 1
"""

STREAM_DOCS_PER_LANGUAGE = (
    f"SELECT lang, count(*) AS file_count FROM ({DETECT_LANGUAGE}) GROUP BY ALL"
)

DOCS_PER_LANGUAGE = f"""
SELECT (row_number() OVER (ORDER BY file_count DESC, lang))::INTEGER AS list_no, * FROM ({STREAM_DOCS_PER_LANGUAGE})
"""

LANGUAGE_CONFUSION = f"""
SELECT coalesce(lang_label, 'unlabelled') AS lang_label, coalesce(lang, 'undetected') AS detected_lang,
    count(*) AS file_count
FROM text_files LEFT JOIN ({DETECT_LANGUAGE}) USING (file_name)
GROUP BY 1, 2
"""

_OUT_OF_VOCABULARY_WORDS = f"""
SELECT * FROM ({DOC_VOCABULARY}) JOIN ({DETECT_LANGUAGE}) USING (file_name)
ANTI JOIN ({IMPORT_LEXICON}) USING (lang, word)
"""

LEXICON_GAPS = _top_twenty(
    _OUT_OF_VOCABULARY_WORDS, "word", "file_count", within="lang"
)
