"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, ranked among all valid values of its format, and mapped to another one by a
keyed Feistel permutation. The pseudonym is also valid and has the same length and punctuation. The
mapping is deterministic across documents without a lookup table or shuffle, collision-free, and
reversible by anyone who has the key.
"""

import math
import re
import string
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from lakeworks.llm.feistel import Permutation
from lakeworks.llm.texts import map_text_batches

# Maps one sequence of values to another, where each position has its own alphabet.
PermuteFn = Callable[[Sequence, Sequence[Sequence]], list]

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of US Social Security numbers.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_matches(value: str, pattern: str, replacements: Iterable[object]) -> str:
    """Replace each match of ``pattern`` with the next replacement, zero-padded to the match width."""
    remaining = iter(replacements)
    return re.sub(
        pattern, lambda match: str(next(remaining)).zfill(len(match[0])), value
    )


def _permute_characters(value: str, exchange: PermuteFn) -> str:
    """Map digits to digits and ASCII letters to letters of the same case."""
    characters = re.findall("[0-9A-Za-z]", value)
    alphabets = [
        next(a for a in _ALPHABETS if character in a) for character in characters
    ]
    return _replace_matches(value, "[0-9A-Za-z]", exchange(characters, alphabets))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)


def _pseudonymize_card(value: str, exchange: PermuteFn) -> str:
    """Preserve the first digit, which identifies the card network, and recompute the check digit."""
    digits = _extract_digits(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        raise ValueError("wrong check digit")
    payload = digits[0] + _permute_characters(digits[1:-1], exchange)
    return _replace_matches(value, "[0-9]", payload + _luhn_check_digit(payload))


def _pseudonymize_iban(value: str, exchange: PermuteFn) -> str:
    """Preserve the country code and recompute the check digits."""

    def build_iban(account: str) -> str:
        rearranged = f"{account}{value[:2]}00".replace(" ", "")
        remainder = (
            int("".join(str(int(character, 36)) for character in rearranged)) % 97
        )
        return f"{value[:2]}{98 - remainder:02d}{account}"

    if build_iban(value[4:]) != value:
        raise ValueError("wrong check digits")
    return build_iban(_permute_characters(value[4:], exchange))


def _pseudonymize_phone(value: str, exchange: PermuteFn) -> str:
    """Permute the last ten digits, always preserving the first digit of an international number."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        raise ValueError("too few or too many digits")
    prefix_len = max(len(digits) - 10, value.startswith("+"))
    return _replace_matches(
        value,
        "[0-9]",
        digits[:prefix_len] + _permute_characters(digits[prefix_len:], exchange),
    )


def _pseudonymize_ssn(value: str, exchange: PermuteFn) -> str:
    return _replace_matches(
        value, "[0-9]+", exchange(list(map(int, value.split("-"))), _SSN_PARTS)
    )


def _pseudonymize_ipv4(value: str, exchange: PermuteFn) -> str:
    octets = value.split(".")
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return _replace_matches(
        value, "[0-9]+", exchange(list(map(int, octets)), alphabets)
    )


def _infer_date_fields(value: str) -> list[str]:
    """Infer the field order. Slash-separated dates are parsed as month-first where possible."""
    first_field = re.match("[0-9]+", value)[0]
    if len(first_field) == 4:
        return ["year", "month", "day"]
    month_first = "/" in value and int(first_field) <= 12
    return ["month", "day", "year"] if month_first else ["day", "month", "year"]


def _pseudonymize_date(value: str, exchange: PermuteFn) -> str:
    """Permute the date's ordinal, cycle-walking until the result fits the original format."""
    fields = _infer_date_fields(value)
    ordinal = date(
        **dict(zip(fields, map(int, re.findall("[0-9]+", value))))
    ).toordinal()
    while True:
        [ordinal] = exchange([ordinal], [_DATE_ORDINALS])
        formatted = _replace_matches(
            value, "[0-9]+", (getattr(date.fromordinal(ordinal), f) for f in fields)
        )
        if len(formatted) == len(value) and _infer_date_fields(formatted) == fields:
            return formatted


def _pseudonymize_email(value: str, exchange: PermuteFn) -> str:
    """Permute everything but the top-level domain case-insensitively, then restore the case."""
    prefix, _, tld = value.rpartition(".")
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), prefix)
    char_pairs = zip(prefix, _permute_characters(lowercased, exchange))
    recased = (
        new.upper() if old in string.ascii_uppercase else new for old, new in char_pairs
    )
    return f"{''.join(recased)}.{tld}"


# The kind, regex and pseudonymizer of each format. A pseudonymizer raises ValueError if the value
# is invalid.
_PII_FORMATS = (
    (
        "email",
        r"(?<![.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    (
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?",
        _pseudonymize_iban,
    ),
    (
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymize_card,
    ),
    ("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    (
        "date",
        r"[0-9]{4}(?:[-/][0-9]{1,2}){2}|(?:[0-9]{1,2}[-./]){2}[0-9]{4}",
        _pseudonymize_date,
    ),
    ("ipv4", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymize_ipv4),
    (
        "phone",
        r"(?:\+1[ .-]?|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymize_phone,
    ),
    ("phone", r"\+[1-9](?:[ -]?[()]?[ -]?[0-9]){7,14}(?!/[0-9])", _pseudonymize_phone),
)
# A match must not be part of a longer word or number, but a date may be followed by a time.
_CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?<![0-9][.-])(?:{})(?:(?=T[0-9][0-9]:)|(?!\w|[.-][0-9]))".format(
        "|".join(f"({pattern})" for _, pattern, _ in _PII_FORMATS)
    )
)


def rewrite_pii(
    text: str, key: bytes, steps: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and its (kind, start, end) spans; ``steps=-1`` reverses it."""
    parts, spans, last_end, search_pos = [], [], 0, 0
    while candidate := _CANDIDATE_PATTERN.search(text, search_pos):
        start = candidate.start()
        if resolved := _resolve_candidate(candidate, key, steps):
            kind, pseudonym = resolved
            parts += [text[last_end:start], pseudonym]
            last_end = start + len(pseudonym)
            spans.append((kind, start, last_end))
        search_pos = max(start + 1, last_end)
    return "".join([*parts, text[last_end:]]), spans


def _resolve_candidate(
    candidate: re.Match, key: bytes, steps: int
) -> tuple[str, str] | None:
    """Return a candidate's kind and pseudonym, dropping trailing groups until it is valid."""
    while candidate:
        kind, _, pseudonymizer = _PII_FORMATS[candidate.lastindex - 1]
        with suppress(ValueError):
            return kind, pseudonymizer(
                candidate[0], partial(_permute_values, key, kind, steps)
            )
        candidate = _CANDIDATE_PATTERN.match(candidate[0].rpartition(" ")[0])
    return None


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``pii_spans``: ``kind``, ``start`` and ``end`` in code points.

    Detects card numbers and IBANs with valid check digits, valid Social Security numbers, IPv4
    addresses, phone numbers, email addresses, and valid numeric dates from 1900 to 2099, such as
    2024-12-31, 1.12.2024 or 12/31/2024. All other text is unchanged, and a null text stays null
    with no spans. Rows are processed independently, so ids may be null or duplicated.
    """
    return _rewrite_rows(docs, key, 1)


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using only the texts and the key.

    The round trip fails only if a pseudonym happens to form a valid value with adjacent digits.
    """
    return _rewrite_rows(docs, key, -1)


def _permute_values(
    key: bytes, kind: str, steps: int, values: Sequence, alphabets: Sequence[Sequence]
) -> list:
    """Encode the values as a mixed-radix integer, permute it, and decode it with the same alphabets."""
    number = 0
    for value, alphabet in zip(values, alphabets):
        number = number * len(alphabet) + alphabet.index(value)
    number = Permutation(key, kind, math.prod(map(len, alphabets))).rotate(
        number, steps
    )
    permuted = []
    for alphabet in reversed(alphabets):
        number, index = divmod(number, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _rewrite_rows(docs: DataFrame, key: bytes, steps: int) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key")

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        """Rewrite a batch, returning null for texts without PII to avoid sending them back to the JVM."""
        results = [(None, [])] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            text, spans = rewrite_pii(texts[row_idx].as_py(), key, steps)
            if spans:
                results[row_idx] = (text, spans)
        return pa.array(results, _RESULT_TYPE)

    rewritten_df = docs.withColumn(
        "pii_spans",
        map_text_batches(rewrite_batch, from_arrow_type(_RESULT_TYPE).toDDL()),
    )
    return rewritten_df.withColumns(
        {
            "text": coalesce("pii_spans.text", "text"),
            "pii_spans": col("pii_spans.spans"),
        }
    )
