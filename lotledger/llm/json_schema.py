"""Validate JSON values against JSON Schemas stored in a column, using built-in Spark functions.

Supports the keywords used in tool definitions: ``type``, ``enum``, ``const``, ``minimum``, ``maximum``,
``exclusiveMinimum``, ``exclusiveMaximum``, ``minLength``, ``maxLength``, ``pattern`` (a Java regular expression),
``minItems``, ``maxItems``, ``required``, ``properties``, ``additionalProperties``, ``items``, ``allOf``, ``anyOf``,
``oneOf``, ``not`` and ``$ref`` (a pointer into the same schema). Any other constraint on a value is reported as an
``unsupported keyword``, so that an unchecked value never looks valid. Annotations such as ``description`` are ignored.

A single fixed-size expression validates values breadth-first, to any depth. A top-down pass collects *candidate
violations* (the ``claims`` field), each *scoped* to the nearest enclosing ``anyOf``, ``oneOf`` or ``not`` branch.
A bottom-up pass then resolves each of those keywords by counting its branches that have no confirmed violation.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm.frames import let

_MEMBERS_TYPE = "map<string, variant>"
_NODES_TYPE = "array<struct<id string, scope string, path string, value variant, schema variant, refs array<string>>>"
_CANDIDATE_VIOLATIONS_TYPE = (
    "array<struct<scope string, path string, rule string, branches array<string>>>"
)
# JSON types keyed by the first character of the serialized value. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_BRANCHING_KEYWORDS = ["anyOf", "oneOf", "not"]
_STRUCTURAL_KEYWORDS = [
    "required",
    "properties",
    "additionalProperties",
    "allOf",
    "$defs",
    "definitions",
]
_ANNOTATION_KEYWORDS = [
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
]
_FLAG_KEYWORDS = ["deprecated", "readOnly", "writeOnly"]
# Scope of candidate violations that are not nested under any branching keyword.
_ROOT_SCOPE = ""


def schema_violations(value: Column, schema: Column) -> Column:
    """What the variant ``value`` breaks in the variant ``schema``, as sorted texts like ``$.days: maximum``."""

    def make_state(nodes: Column, candidates: Column) -> Column:
        return F.struct(
            nodes.cast(_NODES_TYPE).alias("nodes"),
            candidates.cast(f"array<{_CANDIDATE_VIOLATIONS_TYPE}>").alias("claims"),
        )

    def visit_level(state: Column, _: Column) -> Column:
        candidates = F.flatten(
            F.transform(
                state.nodes, lambda node: _node_candidate_violations(node, schema)
            )
        )
        children = F.flatten(
            F.transform(state.nodes, lambda node: _child_nodes(node, schema))
        )
        return F.when(
            F.size(state.nodes) > 0,
            make_state(children, F.concat(F.array(candidates), state.claims)),
        ).otherwise(state)

    def run_pass(state: Column, _: Column) -> Column:
        # Between references, each level is nested one object deeper in the schema, so its object count bounds the depth.
        levels = F.sequence(F.lit(0), _count_matches(schema, r"\{"))
        return F.when(
            F.size(state.nodes) > 0, F.aggregate(levels, state, visit_level)
        ).otherwise(state)

    # A reference is followed at most once at each depth of the value.
    n_refs = _count_matches(schema, r'"\$ref"')
    passes = F.sequence(
        F.lit(0),
        F.when(n_refs > 0, n_refs * (1 + _count_matches(value, r"[\[{]"))).otherwise(0),
    )
    root = _make_node(
        F.lit("root"), F.lit(_ROOT_SCOPE), F.lit("$"), value, schema, F.array()
    )
    return F.aggregate(
        passes,
        make_state(F.array(root), F.array()),
        run_pass,
        lambda state: _resolve_violations(state.claims),
    )


def _resolve_violations(candidates_by_level: Column) -> Column:
    """Return messages for the confirmed root-scope violations, given each level's candidates, deepest first."""

    def resolve_level(confirmed: Column, candidates: Column) -> Column:
        def is_confirmed(candidate: Column) -> Column:
            n_valid_branches = F.size(
                F.array_except(candidate.branches, confirmed.scope)
            )
            return (
                F.when(candidate.rule == "anyOf", n_valid_branches == 0)
                .when(candidate.rule == "oneOf", n_valid_branches != 1)
                .when(candidate.rule == "not", n_valid_branches > 0)
                .otherwise(True)
            )

        return F.concat(confirmed, F.filter(candidates, is_confirmed))

    root_violations = F.filter(
        F.aggregate(
            candidates_by_level,
            F.array().cast(_CANDIDATE_VIOLATIONS_TYPE),
            resolve_level,
        ),
        lambda v: v.scope == _ROOT_SCOPE,
    )
    return F.sort_array(
        F.array_distinct(
            F.transform(root_violations, lambda v: F.concat_ws(": ", v.path, v.rule))
        )
    )


def _make_node(*fields: Column) -> Column:
    """Build a node pairing a value with its schema. ``refs`` lists the references followed since reaching the value."""
    names = ("id", "scope", "path", "value", "schema", "refs")
    return F.struct(
        *(field.alias(name) for name, field in zip(names, fields, strict=True))
    )


def _make_candidate_violation(
    scope: Column, path: Column, rule: Column, branches: Column
) -> Column:
    return F.struct(
        scope.alias("scope"),
        path.alias("path"),
        rule.alias("rule"),
        branches.alias("branches"),
    )


def _get_keyword(node: Column, keyword: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(node.schema, f"$.{keyword}", data_type)


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(F.to_json(value), F.lit(pattern))


def _json_type(value: Column) -> Column:
    type_by_first_char = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPE_BY_FIRST_CHAR.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(type_by_first_char, F.left(F.to_json(value), F.lit(1))),
        F.lit("number"),
    )


def _child_id(node: Column, segment: Column | str, index: Column | int) -> Column:
    return F.concat_ws("/", node.id, F.lit(segment), F.lit(index))


def _node_candidate_violations(node: Column, root_schema: Column) -> Column:
    def make_leaf_violation(
        path: Column, rule: Column | str, scope: Column = node.scope
    ) -> Column:
        return _make_candidate_violation(
            scope, path, F.lit(rule), F.array().cast("array<string>")
        )

    def check_keyword(entry: Column, json_type: Column) -> Column:
        subschemas = F.coalesce(
            entry.value.try_cast("array<variant>"), F.array(entry.value)
        )
        branches = F.transform(
            subschemas, lambda _, index: _child_id(node, entry.key, index)
        )
        unsupported = make_leaf_violation(
            node.path,
            F.concat(F.lit("unsupported keyword "), entry.key),
            F.lit(_ROOT_SCOPE),
        )
        violation = let(
            _violates_keyword(node, json_type, entry.key, entry.value, root_schema),
            lambda violated: F.when(violated.isNull(), unsupported).when(
                violated, make_leaf_violation(node.path, entry.key)
            ),
        )
        return F.when(
            entry.key.isin(_BRANCHING_KEYWORDS),
            _make_candidate_violation(node.scope, node.path, entry.key, branches),
        ).otherwise(violation)

    def is_rule(entry: Column) -> Column:
        return ~entry.key.isin(
            _STRUCTURAL_KEYWORDS + _ANNOTATION_KEYWORDS + _FLAG_KEYWORDS
        ) & ~entry.key.startswith("x-")

    rules = F.filter(F.map_entries(node.schema.try_cast(_MEMBERS_TYPE)), is_rule)
    keyword_violations = let(
        _json_type(node.value),
        lambda json_type: F.transform(
            rules, lambda entry: check_keyword(entry, json_type)
        ),
    )
    false_schema_violations = F.array(
        F.when(
            F.to_json(node.schema) == "false",
            make_leaf_violation(node.path, "not allowed"),
        )
    )
    missing_keys = F.array_except(
        _get_keyword(node, "required", "array<string>"),
        F.map_keys(node.value.try_cast(_MEMBERS_TYPE)),
    )
    required_violations = F.transform(
        missing_keys,
        lambda key: make_leaf_violation(F.concat_ws(".", node.path, key), "required"),
    )
    candidates = F.concat(
        F.coalesce(keyword_violations, false_schema_violations),
        F.coalesce(required_violations, F.array()),
    )
    return F.filter(candidates, lambda candidate: candidate.isNotNull())


def _violates_keyword(
    node: Column,
    json_type: Column,
    keyword: Column,
    operand: Column,
    root_schema: Column,
) -> Column:
    """Return whether the node's value, of type ``json_type``, violates ``keyword``, or null if it cannot be checked."""
    number = node.value.try_cast("double")
    text = node.value.try_cast("string")
    is_number, is_string, is_array = (
        json_type == expected for expected in ("number", "string", "array")
    )
    n_items = F.array_size(node.value.try_cast("array<variant>"))
    limit = F.when(_json_type(operand) != "boolean", operand.try_cast("double"))
    operand_str = operand.try_cast("string")
    allowed_types = F.coalesce(operand.try_cast("array<string>"), F.array(operand_str))
    matches_integer = (
        F.array_contains(allowed_types, "integer")
        & is_number
        & (number % 1).eqNullSafe(0)
    )
    enum_values = F.transform(
        operand.try_cast("array<variant>"), lambda value: F.to_json(value)
    )
    # Matching against a malformed pattern would fail the whole job, so check that it compiles first.
    is_valid_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), operand_str
    ).isNotNull()
    checks = {
        "type": ~(F.array_contains(allowed_types, json_type) | matches_integer),
        "enum": ~F.array_contains(enum_values, F.to_json(node.value)),
        "const": F.to_json(node.value) != F.to_json(operand),
        "minimum": is_number & (number < limit),
        "maximum": is_number & (number > limit),
        "exclusiveMinimum": is_number & (number <= limit),
        "exclusiveMaximum": is_number & (number >= limit),
        "minLength": is_string & (F.length(text) < limit),
        "maxLength": is_string & (F.length(text) > limit),
        "pattern": is_string
        & F.when(is_valid_regex, ~F.regexp_like(text, operand_str)),
        "minItems": is_array & (n_items < limit),
        "maxItems": is_array & (n_items > limit),
        "items": F.when(_json_type(operand) != "array", False),
        "$ref": F.when(_resolve_ref(node, root_schema).isNotNull(), False),
        # A nested $id is unsupported because it would change how the references under it resolve.
        "$id": F.when(F.to_json(node.schema) == F.to_json(root_schema), False),
    }
    first, *rest = checks
    return reduce(
        lambda acc, key: acc.when(keyword == key, checks[key]),
        rest,
        F.when(keyword == first, checks[first]),
    )


def _resolve_ref(node: Column, root_schema: Column) -> Column:
    """Resolve the node's ``$ref`` within ``root_schema``. Return null if it is missing, unresolvable or circular."""

    def resolve_token(current: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        item = F.get(current.try_cast("array<variant>"), token.try_cast("int"))
        return F.coalesce(F.try_element_at(current.try_cast(_MEMBERS_TYPE), key), item)

    ref = _get_keyword(node, "$ref", "string")
    pointer = F.try_url_decode(F.replace(ref, F.lit("+"), F.lit("%2B")))
    target = F.aggregate(
        F.regexp_extract_all(pointer, F.lit("/([^/]*)")), root_schema, resolve_token
    )
    return F.when(ref.rlike("^#(/|$)") & ~F.array_contains(node.refs, ref), target)


def _child_nodes(node: Column, root_schema: Column) -> Column:
    """Return a node for each member or item that has a schema, and for each subschema applied to the value itself."""
    no_refs = F.array().cast("array<string>")

    def make_member_node(entry: Column, index: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(node, "properties", _MEMBERS_TYPE), entry.key
        )
        schema = F.coalesce(property_schema, _get_keyword(node, "additionalProperties"))
        path = F.concat_ws(".", node.path, entry.key)
        return _make_node(
            _child_id(node, "member", index),
            node.scope,
            path,
            entry.value,
            schema,
            no_refs,
        )

    def make_item_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", node.path, index)
        return _make_node(
            _child_id(node, "item", index),
            node.scope,
            path,
            value,
            _get_keyword(node, "items"),
            no_refs,
        )

    def make_subschema_nodes(
        keyword: str, subschemas: Column, refs: Column = node.refs
    ) -> Column:
        def make_branch_node(schema: Column, index: Column) -> Column:
            child_id = _child_id(node, keyword, index)
            child = _make_node(
                child_id,
                child_id if keyword in _BRANCHING_KEYWORDS else node.scope,
                node.path,
                node.value,
                schema,
                refs,
            )
            return F.when(schema.isNotNull(), child)

        return F.transform(subschemas, make_branch_node)

    child_arrays = [
        F.transform(
            F.map_entries(node.value.try_cast(_MEMBERS_TYPE)), make_member_node
        ),
        F.transform(node.value.try_cast("array<variant>"), make_item_node),
        *(
            make_subschema_nodes(keyword, _get_keyword(node, keyword, "array<variant>"))
            for keyword in ("allOf", "anyOf", "oneOf")
        ),
        make_subschema_nodes("not", F.array(_get_keyword(node, "not"))),
        make_subschema_nodes(
            "$ref",
            F.array(_resolve_ref(node, root_schema)),
            F.concat(node.refs, F.array(_get_keyword(node, "$ref", "string"))),
        ),
    ]
    return F.filter(
        F.concat(*(F.coalesce(nodes, F.array()) for nodes in child_arrays)),
        lambda child: child.schema.isNotNull(),
    )
