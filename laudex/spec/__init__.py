"""The structured-report template, reduced on the driver to plain constraint lists.

The template (``template.json``) describes each leaf with a short notation:

* ``"string"``, ``"boolean"``: a JSON string or boolean;
* ``"float"``, ``"float[0.0-1.0]"``, ``"int"``, ``"int[1-12]"``: a JSON number, whole for ``int``,
  optionally with an inclusive range;
* ``"a|b|c"``: one of the listed strings;
* a trailing ``|null`` alternative: the leaf may be null;
* ``[]``: an array of free-text strings; ``["enum: a|b"]``: an array of listed strings;
* an object, or an array holding one object: nested records.

:class:`Spec` flattens that tree once into objects, arrays and leaves with their paths, so that the
validation, projection and prompt code can build Spark column expressions from it without walking
JSON per row. The finding template (the element of ``descricao_achados``) is flattened separately,
with paths relative to one finding.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import resources

from pyspark.sql import types as T

FINDINGS_KEY = "descricao_achados"

_RANGE = re.compile(r"^(float|int)\[(-?[0-9.]+)-(-?[0-9.]+)\]$")


@dataclass(frozen=True)
class Leaf:
    """A template leaf: its key path, kind, nullability, allowed values and range."""

    path: tuple[str, ...]
    kind: str  # string, boolean, float, int, enum, array, enum_array
    nullable: bool
    values: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None

    @property
    def is_array(self) -> bool:
        return self.kind in ("array", "enum_array")


@dataclass(frozen=True)
class ObjectNode:
    """A template object: its key path and the keys it may hold, in template order."""

    path: tuple[str, ...]
    keys: tuple[str, ...]


@dataclass
class Tree:
    """Flattened template subtree: objects, leaves and arrays (leaf arrays and object arrays)."""

    objects: list[ObjectNode] = field(default_factory=list)
    leaves: list[Leaf] = field(default_factory=list)
    arrays: list[tuple[str, ...]] = field(default_factory=list)


def parse_notation(path: tuple[str, ...], note) -> Leaf:
    """Turn one template notation into a :class:`Leaf`."""
    if isinstance(note, list):
        if not note:
            return Leaf(path, "array", False)
        text = note[0].strip()
        if not text.startswith("enum:"):
            raise ValueError(f"unsupported array notation at {path}: {note!r}")
        values = tuple(v.strip() for v in text[len("enum:"):].split("|"))
        return Leaf(path, "enum_array", False, values)
    alts = [a.strip() for a in str(note).split("|")]
    nullable = "null" in alts
    alts = [a for a in alts if a != "null"]
    if len(alts) == 1:
        head = alts[0]
        if head in ("string", "boolean", "float", "int"):
            return Leaf(path, head, nullable)
        m = _RANGE.match(head)
        if m:
            return Leaf(path, m.group(1), nullable, (), float(m.group(2)), float(m.group(3)))
    return Leaf(path, "enum", nullable, tuple(alts))


def _flatten(node: dict, path: tuple[str, ...], tree: Tree, findings: dict) -> None:
    tree.objects.append(ObjectNode(path, tuple(node.keys())))
    for key, value in node.items():
        child = path + (key,)
        if isinstance(value, dict):
            _flatten(value, child, tree, findings)
        elif isinstance(value, list) and value and isinstance(value[0], dict):
            tree.arrays.append(child)
            findings[child] = value[0]
        else:
            leaf = parse_notation(child, value)
            tree.leaves.append(leaf)
            if leaf.is_array:
                tree.arrays.append(child)


class Spec:
    """A document template plus the derived constraint lists and Spark types."""

    def __init__(self, template: dict):
        self.template = template
        self.top = Tree()
        nested: dict[tuple[str, ...], dict] = {}
        _flatten(template, (), self.top, nested)
        if list(nested) != [(FINDINGS_KEY,)]:
            raise ValueError("the template must hold exactly one array of objects, the findings")
        self.finding_template = nested[(FINDINGS_KEY,)]
        self.finding = Tree()
        _flatten(self.finding_template, (), self.finding, {})
        # Sections: top-level objects that carry their own confidence.
        self.sections = tuple(
            k for k, v in template.items() if isinstance(v, dict) and "confianca" in v
        )
        self.descriptor_keys = tuple(
            k for k, v in self.finding_template.items()
            if isinstance(v, dict) and "confianca" in v
        )

    @property
    def leaf_count(self) -> int:
        return len(self.top.leaves) + len(self.finding.leaves)

    def leaf(self, *path: str) -> Leaf:
        for leaf in self.top.leaves:
            if leaf.path == path:
                return leaf
        raise KeyError(path)

    def finding_leaf(self, *path: str) -> Leaf:
        for leaf in self.finding.leaves:
            if leaf.path == path:
                return leaf
        raise KeyError(path)

    def spark_type(self) -> T.StructType:
        """The whole template as a Spark ``StructType`` (enums as strings)."""
        return _struct_type(self.template)

    def as_text(self) -> str:
        """The template as JSON text, for prompts."""
        return json.dumps(self.template, ensure_ascii=False, indent=2)


_LEAF_TYPES = {
    "string": T.StringType(),
    "enum": T.StringType(),
    "boolean": T.BooleanType(),
    "float": T.DoubleType(),
    "int": T.IntegerType(),
    "array": T.ArrayType(T.StringType()),
    "enum_array": T.ArrayType(T.StringType()),
}


def _struct_type(node: dict) -> T.StructType:
    fields = []
    for key, value in node.items():
        if isinstance(value, dict):
            dtype = _struct_type(value)
        elif isinstance(value, list) and value and isinstance(value[0], dict):
            dtype = T.ArrayType(_struct_type(value[0]))
        else:
            dtype = _LEAF_TYPES[parse_notation((key,), value).kind]
        fields.append(T.StructField(key, dtype, True))
    return T.StructType(fields)


@lru_cache(maxsize=1)
def mammography() -> Spec:
    """The bundled mammography report template."""
    text = resources.files(__package__).joinpath("template.json").read_text(encoding="utf-8")
    return Spec(json.loads(text))


def prompt_instructions() -> str:
    """The bundled extraction instructions for the mammography template."""
    return resources.files(__package__).joinpath("instructions.md").read_text(encoding="utf-8")
