"""Semicolon token lists and rule match keys as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import WHITESPACE, _col, is_blank, normalize_text


def split_tokens(c, cfg: Config = DEFAULT) -> Column:
    """Split on the delimiter and trim each token (empty tokens kept)."""
    parts = F.split(_col(c), "\\Q" + cfg.token_delimiter + "\\E")
    return F.transform(parts, lambda t: F.btrim(t, F.lit(WHITESPACE)))


def nonempty_tokens(c, cfg: Config = DEFAULT) -> Column:
    """Trimmed tokens with empty ones dropped; NULL for a NULL cell."""
    return F.filter(split_tokens(c, cfg), lambda t: t != F.lit(""))


def canonical_tokens(c, cfg: Config = DEFAULT) -> Column:
    """Split, trim, drop empties, deduplicate, sort bytewise, join with '; '.
    No token left, or NULL, gives NULL."""
    toks = F.array_sort(F.array_distinct(nonempty_tokens(c, cfg)))
    return F.when(F.size(toks) > 0, F.array_join(toks, cfg.token_joiner))


def merge_tokens(first, second, cfg: Config = DEFAULT) -> Column:
    """Order-preserving union of two token lists, ``first`` first.

    If one side is NULL or blank the other is returned unchanged; otherwise both
    are split and trimmed, empties dropped, and each distinct token is kept at
    its first occurrence.
    """
    first, second = _col(first), _col(second)
    merged = F.array_join(
        F.array_distinct(F.concat(nonempty_tokens(first, cfg), nonempty_tokens(second, cfg))),
        cfg.token_joiner,
    )
    return F.when(is_blank(first), second).when(is_blank(second), first).otherwise(merged)


def match_key(c, column: str, pass_index: int, cfg: Config = DEFAULT) -> Column:
    """Key a rule value or cell is matched on.

    In pass 1, and for columns other than the exact-key ones, it is the
    normalize_text of the value; later passes use the exact text. NULL keeps a
    NULL key, which matches only NULL and differs from ''.
    """
    c = _col(c)
    if pass_index == 1 and column not in cfg.exact_key_columns:
        return normalize_text(c)
    return c


def match_key_dynamic(c, column: Column, pass_index: int, cfg: Config = DEFAULT) -> Column:
    """match_key where the column name is itself a Column (rule tables)."""
    c = _col(c)
    if pass_index != 1:
        return c
    return F.when(column.isin(*cfg.exact_key_columns), c).otherwise(normalize_text(c))


def condition_holds(current, condition, condition_key, token_column: bool,
                    key_fn, cfg: Config = DEFAULT) -> Column:
    """Whether a rule's target condition holds for a cell.

    ``key_fn`` maps a Column to its match key. Plain columns: key(current)
    equals the condition key, NULL equal to NULL. Token columns: a NULL
    condition matches only NULL, the wildcard matches anything including NULL,
    otherwise the condition key equals the key of one trimmed token or of the
    whole cell. The wildcard is literal text on plain columns.
    """
    current, condition, condition_key = _col(current), _col(condition), _col(condition_key)
    if not token_column:
        return key_fn(current).eqNullSafe(condition_key)
    token_hit = F.exists(split_tokens(current, cfg), lambda t: key_fn(t) == condition_key)
    return (
        F.when(condition.isNull(), current.isNull())
        .when(condition == F.lit(cfg.wildcard), F.lit(True))
        .otherwise(F.coalesce((key_fn(current) == condition_key) | token_hit, F.lit(False)))
    )
