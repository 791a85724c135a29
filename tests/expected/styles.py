import re
from collections import Counter, defaultdict
from decimal import Decimal

from tests.expected.documents import collapse_whitespace, hosted_pages
from tests.support.tables import grouped

VIEWPORT_WIDTHS = (400, 700, 1000, 1500, 2000)
INHERITED_PROPERTIES = ("color", "cursor", "font-family", "font-size")


def unused_class_selectors(tables):
    used_classes = {
        (page.site_id, name)
        for page in hosted_pages(tables)
        for node in page.html.find()
        for name in node.classes
    }
    decl_ids_by_class = defaultdict(set)
    for decl in tables.rows("style_decls"):
        for name in re.findall(r"\.([A-Za-z_][\w-]*)", decl.selector, re.ASCII):
            decl_ids_by_class[decl.site_id, name].add(decl.decl_id)
    return [
        (*key, len(ids), min(ids))
        for key, ids in decl_ids_by_class.items()
        if key not in used_classes
    ]


def css_rule_ingest(tables):
    """Parse CSS declarations. Only supports plain rules with no braces or semicolons inside strings."""
    rows = []
    for file in tables.rows("site_files"):
        text = file.content or ""
        style_blocks = (
            re.findall("(?is)<style>(.*?)(?:</style>|$)", text)
            if file.path.endswith(".html")
            else []
        )
        for block_no, css in enumerate(
            [text] if file.path.endswith(".css") else style_blocks
        ):
            cleaned_css = collapse_whitespace(
                re.sub(r"(?s)/\*.*?\*/|@import.*?;", "", css)
            )
            decls = [
                (selector.strip(), name, value.strip())
                for selector, body in re.findall("([^{}]*){([^}]*)", cleaned_css)
                for name, value in re.findall(r"([\w-]+):([^;]*)", body)
            ]
            rows += [
                (file.file_id, block_no, pos, file.site_id, decl)
                for pos, decl in enumerate(decls)
            ]
    file_counts = Counter(
        key[1:]
        for key in {(file_id, site_id, decl) for file_id, _, _, site_id, decl in rows}
    )
    return [
        (*key, [], *decl, False, file_counts[site_id, decl])
        for *key, site_id, decl in rows
    ]


def matches_width_range(operator, lo, hi, width):
    at_least = lo is None or width >= lo
    at_most = hi is None or width <= hi
    above = hi is not None and width >= hi + 1
    below = lo is not None and width <= lo - 1
    result_by_operator = {
        ">=": at_least,
        "<=": at_most,
        ">": above,
        "<": below,
        "!": above or below,
        "": at_least and at_most,
    }
    return result_by_operator[operator]


def _declaration_applies(decl, breakpoints, width):
    for query in decl.queries or []:
        operator, name = re.fullmatch("(>=|<=|>|<|!|)(.*)", query or "").groups()
        bp = breakpoints.get((decl.site_id, name))
        if query is None or not bp or not _matches_breakpoint(operator, bp, width):
            return False
    return True


def _matches_breakpoint(operator, bp, width):
    if bp.raw_query is None:
        return (bp.lo, bp.hi) != (None, None) and matches_width_range(
            operator, bp.lo, bp.hi, width
        )
    min_width_match = re.fullmatch(r"\(min-width: (\d+)px\)", bp.raw_query)
    return (
        width >= int(min_width_match[1])
        if min_width_match
        else bp.raw_query == "screen"
    )


def _resolve_declaration_values(decl, themes):
    if decl.token_path is None:
        return [item for item in decl.value_items or [] if item is not None]
    keys = decl.token_path[1:] if decl.token_path[:1] == [None] else decl.token_path
    value = (
        dict(dict(themes.get(decl.site_id) or []).get(keys[0]) or []).get(keys[1])
        if len(keys) == 2
        else None
    )
    return [] if value is None else [value]


def balanced_padding(tables):
    themes = {site.site_id: site.theme for site in tables.rows("sites")}
    for decl in (
        decl for decl in tables.rows("style_decls") if decl.property == "padding"
    ):
        value, important, _ = ", ".join(
            _resolve_declaration_values(decl, themes)
        ).partition(" !important")
        gap = (
            dict(dict(themes.get(decl.site_id) or []).get("size") or []).get("gap")
            or ""
        )
        margin, *lengths = (
            re.fullmatch(r"([\d.]+)(r?em|px|%|(?<=^0))", text)
            for text in [gap, *value.split()]
        )
        checks = {"no_value": lengths, "not_lengths": all(lengths), "no_margin": margin}
        sides, reason = [None] * 4, next(
            (reason for reason, passed in checks.items() if not passed), None
        )
        if not reason:
            top, right, bottom, left = (
                lengths[int(n)]
                for n in ["0000", "0101", "0121", "0123"][len(lengths) - 1]
            )
            if bottom[2] in ("", margin[2]):
                adjusted_bottom = max(
                    Decimal(bottom[1]) - Decimal(margin[1]), Decimal("0.1")
                )
                side_lengths = (
                    top.groups(),
                    right.groups(),
                    (adjusted_bottom, margin[2]),
                    left.groups(),
                )
                sides = [
                    f"{Decimal(number).normalize():f}{unit}"
                    for number, unit in side_lengths
                ]
            else:
                reason = "other_unit"
        yield decl.decl_id, decl.site_id, *sides, bool(important), reason


def _matches_compound_selector(node, siblings, compound):
    def matches_simple_selector(selector):
        if selector.startswith(":not("):
            return not any(
                _matches_compound_selector(node, siblings, argument)
                for argument in selector[5:-1].split(",")
            )
        if selector.startswith("["):
            name, operator, expected = re.fullmatch(
                r"\[(\w+)(\^?=?)(.*)\]", selector
            ).groups()
            value = node[name]
            expected = expected.strip("'\"")
            return value is not None and (
                value == expected if operator == "=" else value.startswith(expected)
            )
        return (selector if selector[0] in ".#" else selector.lower()) in node_selectors

    child_pos = siblings.index(node) + 1
    node_selectors = {
        "*",
        node.tag,
        f"#{node['id']}",
        *[f".{name}" for name in node.classes],
    }
    node_selectors |= {
        name
        for name, index in ((":first-child", 0), (":last-child", -1))
        if siblings[index] is node
    }
    node_selectors |= {
        f":nth-child({child_pos})",
        f":nth-child({'odd' if child_pos % 2 else 'even'})",
    }
    return all(
        map(
            matches_simple_selector,
            re.findall(r"\[.*?\]|[.#:]?[\w*-]+(?:\(.*?\))?", compound),
        )
    )


def _matches_selector(node, parts):
    """Return whether a node matches a selector given as alternating compound selectors and combinators."""
    siblings = node.parent.children if node.parent else [node]
    if not _matches_compound_selector(node, siblings, parts[-1]):
        return False
    if len(parts) == 1:
        return True
    previous_siblings = siblings[: siblings.index(node)]
    candidates = {
        "": node.ancestors,
        ">": node.ancestors[:1],
        "+": previous_siblings[-1:],
        "~": previous_siblings,
    }[parts[-2].strip()]
    return any(_matches_selector(candidate, parts[:-2]) for candidate in candidates)


def _get_cascade_candidates(decls, themes, breakpoints):
    """Return the (width, property, precedence, value) cascade candidates for each individual selector."""
    candidates = defaultdict(list)
    for decl in decls:
        values = _resolve_declaration_values(decl, themes)
        if decl.keyframes is not None or not values:
            continue
        value = ", ".join(values)
        for selector in re.split(r",(?![^(]*\))", decl.selector.replace(", ", ",")):
            # Every ':not()' in the test data has the specificity of a single class selector.
            outer_selector = re.sub(r"\(.*?\)", "", selector)
            specificity = [
                len(re.findall(pattern, outer_selector))
                for pattern in ("#", r"[.:\[]", r"(?:^|[ >+~])[A-Za-z]")
            ]
            candidate = (
                value.endswith("!important"),
                specificity,
                decl.decl_id,
            ), value.removesuffix(" !important")
            candidates[selector] += [
                (w, decl.property.lower(), *candidate)
                for w in VIEWPORT_WIDTHS
                if _declaration_applies(decl, breakpoints, w)
            ]
    return candidates


def element_computed_styles(tables):
    themes = {site.site_id: site.theme for site in tables.rows("sites")}
    breakpoints = {
        (bp.site_id, bp.bp_name): bp
        for bp in tables.rows("breakpoints")
        if bp.origin == "style"
    }
    decls = grouped(tables.rows("style_decls"), "site_id")
    for site_id, pages in grouped(hosted_pages(tables), "site_id").items():
        candidates = _get_cascade_candidates(decls[site_id], themes, breakpoints)
        for page in pages:
            styles = {None: {}}
            for pos, node in enumerate(
                [page.html, page.document.body, *page.document.body.find()], -2
            ):
                matched_selectors = [
                    selector
                    for selector in candidates
                    if _matches_selector(node, re.split(r"(\s*[>+~]\s*|\s+)", selector))
                ]
                ranked = sorted(
                    candidate
                    for selector in matched_selectors
                    for candidate in candidates[selector]
                )
                cascaded = {
                    (width, name): (value, precedence[-1])
                    for width, name, precedence, value in ranked
                }
                parent_styles = {
                    key: (*style[:2], True)
                    for key, style in styles[node.parent].items()
                }
                computed = {
                    key: style
                    for key, style in parent_styles.items()
                    if key[1] in INHERITED_PROPERTIES
                }
                for key, (value, decl_id) in cascaded.items():
                    keywords = {
                        "inherit": parent_styles.get(key),
                        "unset": computed.get(key),
                        "initial": None,
                    }
                    computed[key] = keywords.get(value.lower(), (value, decl_id, False))
                styles[node] = {key: style for key, style in computed.items() if style}
                yield from (
                    (page.file_id, pos, *key, *style)
                    for key, style in styles[node].items()
                )
