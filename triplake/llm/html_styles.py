"""Resolve the CSS properties that control text visibility and layout, from embedded style sheets and inline styles.

Selectors made of a tag, an id and classes are applied in cascade order. Rules that also depend on ancestors,
attributes, state or media queries cannot be evaluated, so they are handled conservatively: they never hide text, and
where they would show an element they reset lower-priority rules to the default.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([^\s;!]*)[^;!]*(!\s*important)?"
)
_COMBINATOR = re.compile(r"[\s>+~]+")
_COMPOUND = re.compile(r"[\w.#-]*")
_NAME = re.compile(r"[.#]?[\w-]+")
_HIDDEN_VALUES = {"none", "hidden", "collapse"}
_DEFAULT = "revert"


class _Declaration(NamedTuple):
    """A property value for elements that match all ``names``. Declarations sort by ascending cascade priority."""

    important: bool
    specificity: tuple[float, ...]
    order: int
    name: str
    value: str
    names: frozenset[str] = frozenset()


class Styles:
    """Style sheet declarations, indexed by the most specific part of each selector."""

    def __init__(self, sheets: Iterable[str] = ()):
        self._by_name: dict[str, list[_Declaration]] = defaultdict(list)
        parsed = (entry for sheet in sheets for entry in _parse_declarations(sheet))
        for order, (selector, conditional, name, value, important) in enumerate(parsed):
            subject = _COMPOUND.match(_COMBINATOR.split(selector)[-1])[0]
            names = frozenset(
                part if part[0] in ".#" else part.lower()
                for part in _NAME.findall(subject)
            )
            is_exact = subject == selector and not conditional
            if names and (is_exact or value not in _HIDDEN_VALUES):
                specificity = (subject.count("#"), subject.count("."), len(names))
                declaration = _Declaration(
                    important,
                    specificity,
                    order,
                    name,
                    value if is_exact else _DEFAULT,
                    names,
                )
                self._by_name[min(names)].append(declaration)

    def __bool__(self) -> bool:
        return bool(self._by_name)

    def of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's property values from the style sheets and its inline ``style``."""
        if not self._by_name and "style" not in attributes:
            return {}
        names = {
            tag,
            "#" + attributes.get("id", ""),
            *("." + name for name in attributes.get("class", "").split()),
        }
        matching = [
            rule
            for name in names
            for rule in self._by_name.get(name, ())
            if rule.names <= names
        ]
        for order, (name, value, important) in enumerate(
            _DECLARATION.findall(attributes.get("style", "").lower())
        ):
            matching.append(
                _Declaration(bool(important), (math.inf,), order, name, value)
            )
        resolved = {rule.name: rule.value for rule in sorted(matching)}
        return {name: value for name, value in resolved.items() if value != _DEFAULT}


def _parse_declarations(sheet: str) -> Iterator[tuple[str, bool, str, str, bool]]:
    """Yield ``(selector, conditional, property, value, important)`` tuples. Nested rules count as conditional."""
    parts = _BRACE.split(_COMMENT.sub("", sheet))
    preludes = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            selectors = preludes.pop().split(",")
            for name, value, important in _DECLARATION.findall(text.lower()):
                for selector in selectors:
                    yield selector.strip(), bool(preludes), name, value, bool(important)
