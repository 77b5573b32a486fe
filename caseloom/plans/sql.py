"""SQL fragments shared by the DuckDB reference queries, which favour readability over performance."""

WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def lookup(list_name: str, key: str) -> str:
    """Return SQL for the value of the first entry matching ``key`` in a lookup list."""
    return f"""(SELECT first(entry.entry_value ORDER BY entry.seq) FROM lookup_lists entry
        WHERE entry.list_name = '{list_name}' AND entry.entry_key = {key})"""


def is_listed(key: str, *list_names: str) -> str:
    """Return SQL that checks whether ``key`` exists in any of the given lookup lists."""
    quoted_names = ", ".join(f"'{name}'" for name in list_names)
    return f"EXISTS (FROM lookup_lists entry WHERE entry.list_name IN ({quoted_names}) AND entry.entry_key = {key})"


def parse_strict_date(expr: str) -> str:
    """Return SQL that parses a valid date in exactly ``yyyy-MM-dd`` format, and yields null otherwise."""
    return rf"(CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END)"


def label_blank(expr: str) -> str:
    """Return SQL that replaces null and empty strings with ``'(blank)'``."""
    return f"coalesce(nullif({expr}, ''), '(blank)')"


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def normalize_whitespace(expr: str) -> str:
    """Return SQL that trims a string and collapses runs of two or more whitespace characters to a single space."""
    return trim_whitespace(f"regexp_replace({expr}, '[{WHITE_SPACE}]{{2,}}', ' ', 'g')")


def answer_values(title: str) -> str:
    """Return SQL for the non-null answer values of a form question."""
    last_item = f"list_filter(answers, lambda item: item.title = '{title}')[-1]"
    return f"coalesce(list_filter({last_item}.vals, lambda val: val IS NOT NULL), [])"


def answer(title: str) -> str:
    """Return SQL for the first answer value of a form question, or null if there is none."""
    return f"({answer_values(title)})[1]"


def answer_text(title: str) -> str:
    """Return SQL for the first answer value of a form question, or ``''`` if there is none."""
    return f"coalesce({answer(title)}, '')"
