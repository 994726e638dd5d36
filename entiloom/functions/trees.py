"""Recursive operations on a single JSON document.

Spark expressions cannot recurse, and documents may be nested to any depth, so these operations are
plain Python that tasks apply to Arrow batches. A *tree* is the output of the ``json`` parser, except
that each number is stored as the ``bytes`` of its shortest exact representation. ``==`` therefore
compares trees by value: 1.0 equals 1, while "1" and true do not.
"""

import json
import re
import sys
from decimal import ROUND_05UP, Context, Decimal
from json.encoder import encode_basestring
from json.scanner import py_make_scanner

Tree = dict | list | str | bytes | bool | None

ROOT_PATH = "$"
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}

# Numbers that would expand to more zeros than this stay in scientific notation to bound memory use.
_MAX_ZEROS = 131_072
_ESCAPE = re.compile(r"\\(?:u(00[01][a-f])|.)")


def parse(text: str) -> Tree:
    """Parse a document, treating invalid JSON as JSON null."""
    try:
        if (
            len(text) < 1_000
            or (bracket_count := text.count("{") + text.count("[")) < 200
        ):
            return _DECODER.decode(text)
        # Only the pure-Python scanner honors the recursion limit. The other operations need it raised too.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * bracket_count + 1_000))
        return (_DECODER if bracket_count < 900 else _Decoder(deep=True)).decode(text)
    except (ValueError, ArithmeticError):
        return None


def render(tree: Tree) -> str:
    """Serialize to canonical JSON: no whitespace, keys sorted by code point, and shortest exact numbers."""
    text = _render(tree)
    if "\\u00" in text:
        text = _ESCAPE.sub(
            lambda match: f"\\u{match[1].upper()}" if match[1] else match[0], text
        )
    return storable(text)


def storable(text: str) -> str:
    """Escape lone surrogates, which JSON can represent but UTF-8 cannot."""
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()


def merge(left: Tree, right: Tree) -> Tree:
    """Recursively merge two objects by key. If either value is not an object, return ``right``."""
    if type(left) is not dict or type(right) is not dict:
        return right
    merged = left | right
    for key, value in right.items():
        if type(value) is dict and key in left:
            merged[key] = merge(left[key], value)
    return merged


def overwritten(mask: Tree, patch: Tree) -> Tree:
    """Add the paths that ``patch`` overwrites to ``mask``, a tree in which null marks a fully replaced value."""
    if type(mask) is not dict or type(patch) is not dict:
        return None
    return mask | {
        key: overwritten(mask.get(key, {}), value) for key, value in patch.items()
    }


def changed_paths(left: Tree, right: Tree, prefix: str = "") -> list[str]:
    """Return the dotted paths where two trees differ, depth first with keys sorted by code point."""
    if type(left) is not dict or type(right) is not dict:
        return [] if _equal(left, right) else [ROOT_PATH]
    paths = []
    for key in sorted(left.keys() | right.keys()):
        old, new = left.get(key, ...), right.get(key, ...)
        if _equal(old, new):
            continue
        if type(old) is dict and type(new) is dict:
            paths += changed_paths(old, new, f"{prefix}{key}.")
        else:
            paths.append(storable(prefix + key))
    return paths


def leaves(tree: Tree, path: str) -> list[tuple[str, Tree]]:
    """Return ``(dotted path, value)`` for each leaf under ``path``. Anything but a non-empty object is a leaf."""
    if type(tree) is not dict or not tree:
        return [(path, tree)]
    return [
        leaf for key, value in tree.items() for leaf in leaves(value, f"{path}.{key}")
    ]


def clamp_to_limits(tree: Tree, max_depth: int, keep_fractions: bool) -> Tree:
    """Empty the containers nested beyond ``max_depth`` and round numbers to fit a decimal or a double.

    A number that a 38-digit decimal cannot closely approximate becomes the nearest double. With
    ``keep_fractions``, it becomes 0.5 instead if it is not an integer.
    """
    if type(tree) is dict:
        return {
            key: clamp_to_limits(value, max_depth - 1, keep_fractions)
            for key, value in tree.items()
            if max_depth
        }
    if type(tree) is list:
        return [
            clamp_to_limits(item, max_depth - 1, keep_fractions)
            for item in tree
            if max_depth
        ]
    if type(tree) is not bytes or (
        b"e" not in tree and len(tree.translate(None, b"-.")) <= 38
    ):
        return tree
    number = Decimal(tree.decode())
    if -10 < number.adjusted() < 36:
        # ROUND_05UP never rounds to a final digit of 0, so non-integers keep a fractional part.
        return _normalize_number(
            f"{Context(37 + min(number.adjusted(), 0), ROUND_05UP).plus(number):f}"
        )
    if keep_fractions and number != number.to_integral_value():
        return b"0.5"
    return f"{float(number):.17e}".replace("inf", "1e999").encode()


def _equal(left: Tree, right: Tree) -> bool:
    try:
        return left == right
    except RecursionError:
        # Too deeply nested for ``==``. Report objects as different so that the caller recurses into them.
        return type(left) is list and _render(left) == _render(right)


def _render(tree: Tree) -> str:
    node_type = type(tree)
    if node_type is str:
        return encode_basestring(tree)
    if node_type is dict:
        members = [
            f"{encode_basestring(key)}:{_render(tree[key])}" for key in sorted(tree)
        ]
        return f"{{{','.join(members)}}}"
    if node_type is bytes:
        return tree.decode()
    if node_type is list:
        return f"[{','.join([_render(item) for item in tree])}]"
    return "null" if tree is None else "true" if tree else "false"


def _normalize_number(text: str) -> bytes:
    if "e" in text or "E" in text:
        number = Decimal(text) or Decimal(0)
        if abs(number.adjusted()) > _MAX_ZEROS:
            mantissa, exponent = f"{number:e}".split("e")
            return _normalize_number(mantissa) + f"e{exponent}".encode()
        text = f"{number:f}"
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return b"0" if text == "-0" else text.encode()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _Decoder(json.JSONDecoder):
    def __init__(self, deep: bool = False) -> None:
        super().__init__(
            parse_float=_normalize_number,
            parse_int=_normalize_number,
            parse_constant=_reject_constant,
        )
        if deep:
            self.scan_once = py_make_scanner(self)

    def __reduce__(self) -> tuple:
        return _Decoder, ()


_DECODER = _Decoder()
