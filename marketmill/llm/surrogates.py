"""Generate unique, format-preserving surrogates for PII entities from a secret key."""

from __future__ import annotations

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.pii_patterns import ALPHABETS, GIVEN_NAMES, NAME_ENDINGS
from marketmill.llm.rows import stored
from marketmill.llm.text import let, total
from marketmill.operators.rows import union_all

_MAX_SAME_LENGTH_ATTEMPTS = 8
_HASH_BLOCK_BYTES = 64
_HEX_PATTERN = r"^(?=.*\d)[\da-f-]{8,}$"


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a lowercase `surrogate` to each distinct `kind` and `identity`.

    A candidate is rejected if it collides with a real identity or an assigned surrogate. When
    candidates collide, the smallest identity keeps the value and the others retry. If an entity's
    format appears exhausted, each further attempt adds one character, which guarantees termination.

    The given-name lists are too small to avoid real names, so each list is permuted instead.
    """
    name_map = F.create_map(
        *(F.lit(name) for pair in _permute_names(key).items() for name in pair)
    )
    kind = F.col("kind")
    identity = F.col("identity")
    surrogate = F.col("surrogate")
    state = entities.withColumn("surrogate", F.when(kind == "name", name_map[identity]))
    real_values = entities.select(kind, F.lower(identity).alias("surrogate"))
    assigned = []
    for attempt in count():
        assigned.append(state.filter(surrogate.isNotNull()))
        pending = state.filter(surrogate.isNull())
        if attempt and pending.isEmpty():
            return union_all(assigned)
        candidates = pending.withColumn("surrogate", _generate_candidate(key, attempt))
        reserved = union_all([real_values, *assigned]).select(
            kind, surrogate, F.lit("").alias("identity")
        )
        holders = (
            union_all([candidates, reserved])
            .groupBy(kind, surrogate)
            .agg(F.min(identity).alias("holder"))
        )
        is_given_name = (kind == "name") & F.map_contains_key(name_map, surrogate)
        is_accepted = (identity == F.col("holder")) & ~is_given_name
        state = stored(
            candidates.join(holders, ["kind", "surrogate"]).select(
                kind, identity, F.when(is_accepted, surrogate).alias("surrogate")
            ),
            "surrogates",
        )


def _permute_names(key: bytes) -> dict[str, str]:
    """Map each given name to its successor in a key-dependent cyclic ordering of its list."""
    successors = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        successors.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return successors


def _generate_candidate(key: bytes, attempt: int) -> Column:
    kind, identity = F.col("kind"), F.col("identity")
    pad_char = F.when(kind == "name", "e").otherwise("1")
    padding = F.repeat(pad_char, max(attempt - _MAX_SAME_LENGTH_ATTEMPTS + 1, 0))
    template = F.concat(padding, F.lower(identity))
    is_hex = kind.isin("ipv6_address", "mac_address") | template.rlike(_HEX_PATTERN)

    def apply_format_rules(randomized: Column) -> Column:
        return (
            F.when(
                kind == "iban",
                _build_iban(identity.substr(1, 2), F.substr(randomized, F.lit(5))),
            )
            .when(
                kind == "card",
                _with_luhn_check_digit(F.overlay(randomized, template.substr(1, 1), 1)),
            )
            .when(kind == "name", _preserve_suffix(template, randomized))
            .otherwise(randomized)
        )

    def generate_from_seed(seed: Column) -> Column:
        randomized = let(
            is_hex, lambda use_hex: _randomize_characters(template, seed, use_hex)
        )
        ip_address = F.when(kind == "ip_address", _generate_ip_address(template, seed))
        return ip_address.otherwise(let(randomized, apply_format_rules))

    return let(
        _hmac(key, F.concat_ws(":", F.lit(str(attempt)), kind, identity)),
        generate_from_seed,
    )


def _randomize_characters(template: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def replace_character(character: Column, index: Column) -> Column:
        alphabet = F.when(is_hex & character.rlike("[a-f]"), "abcdef")
        for pattern, letters in ALPHABETS.items():
            alphabet = alphabet.when(character.rlike(pattern), letters)
        return let(
            alphabet.otherwise(character),
            lambda choices: F.substr(
                choices,
                _seeded_random_int(F.length(choices), seed, index) + 1,
                F.lit(1),
            ),
        )

    return F.array_join(F.transform(F.split(template, ""), replace_character), "")


def _preserve_suffix(name: Column, randomized: Column) -> Column:
    suffix = F.regexp_extract(name, f"(?<=..)(?:{'|'.join(NAME_ENDINGS)})$", 0)
    return F.concat(F.left(randomized, F.length(name) - F.length(suffix)), suffix)


def _generate_ip_address(template: Column, seed: Column) -> Column:
    """Generate an IPv4 address of valid octets, each with as many digits as the original."""

    def generate_octet(digits: Column, index: Column) -> Column:
        width = F.length(digits)
        lower_bound = (
            F.when(width == 1, 0).otherwise(F.pow(10.0, width - 1)).cast("long")
        )
        upper_bound = F.when(width == 3, 256).otherwise(F.pow(10.0, width)).cast("long")
        return (
            lower_bound + _seeded_random_int(upper_bound - lower_bound, seed, index)
        ).cast("string")

    return F.array_join(F.transform(F.split(template, r"\."), generate_octet), ".")


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and an account, computing the ISO 13616 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.split(F.concat(account, country, F.lit("00")), "")
    check_digits = 98 - F.aggregate(rotated, F.lit(0), update_remainder)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit so that the number passes the Luhn check."""

    def append_check_digit(payload: Column) -> Column:
        weighted = F.transform(
            F.split(F.reverse(payload), ""),
            lambda digit, index: digit.cast("int") * (2 - index % 2),
        )
        digit_sum = total(weighted, lambda value: value % 10 + (value > 9).cast("int"))
        return F.concat(payload, F.pmod(-digit_sum, F.lit(10)).cast("string"))

    return let(F.regexp_replace(number, ".$", ""), append_check_digit)


def _seeded_random_int(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound)


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 as specified in RFC 2104."""
    block_key = hashlib.sha256(key).digest() if len(key) > _HASH_BLOCK_BYTES else key
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        padded_key = bytes(
            byte ^ pad for byte in block_key.ljust(_HASH_BLOCK_BYTES, b"\0")
        )
        digest = F.unhex(F.sha2(F.concat(F.lit(padded_key), digest), 256))
    return digest
