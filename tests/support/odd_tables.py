"""Small random tables of edge-case values. All data, including passwords and malformed markup, is synthetic.

Site 1, view 1, visitor 1 and block 1 are hot keys: each has a third or more of the rows referencing its entity type.
"""

from datetime import datetime, timedelta
from itertools import product
from random import Random

from tests.support.tables import ms

SITE_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 9]
RANGE_NAMES = ["small", "medium", "large", "Small", "wide,é", "", "paper", "upright"]
VIEWPORT_WIDTHS = [
    None,
    -1.0,
    0.0,
    360.0,
    360.5,
    361.0,
    480.0,
    480.5,
    481.0,
    700.0,
    736.0,
    1152.0,
    1280.5,
    1920.0,
    1e10,
]
PAGE_PATHS = [
    "index.html",
    "a.html",
    "b c.html",
    "d/index.html",
    "d/é.html",
    "d/e/f.html",
    "d//g.html",
]
OTHER_PATHS = [
    "assets/js/main.js",
    "p.jpg",
    "d/q.PNG",
    "r.webp",
    "s.svg",
    "t.svg",
    "UP.HTML",
]
STYLESHEET_PATHS = ["m.css", "n.css", "d/o.css", "d/e/p.css"]
HREFS = [
    *[
        "",
        "#",
        "#menu",
        "#top",
        "#s1",
        " #s2 ",
        "?q",
        ".",
        "..",
        "./",
        "/",
        "d/",
        "../d/./",
        "d/e/..",
        "d//../g.html",
    ],
    *[
        "a.html",
        "/a.html#s1",
        "../../../a.html?x#nope",
        "A.html",
        "/b c.html",
        "/d/é.html#s2#x",
        "e/f.html",
    ],
    *[
        "/d//g.html",
        "p.jpg",
        "/p.jpg ",
        "/d/q.PNG",
        "x?as=.png",
        "x.gif?v=2",
        "x.mp4\n",
        "/n.css",
        "mailto:x",
    ],
    *[
        "//Cdn.example:80/x",
        "HTTPS://u@v@WWW.example#x",
        "http://",
        " http://late.example",
        "http://é.EXAMPLE?a=1&b",
    ],
]
CLASSES = [
    "gallery",
    "gallery  wide",
    "Gallery",
    "image",
    "image\tgallery",
    "book-item",
    "book-items",
    "a a",
    "",
]
SELECTORS = [
    *[
        "html",
        "body",
        "A",
        "nav li",
        "h1, h2",
        ".gallery > a",
        "#s1 .image",
        "div.gallery.wide",
        "li+li",
        "p ~ div",
    ],
    *[
        "*",
        "ul > li:first-child a",
        "div > :last-child",
        ".a:hover",
        ":not(.x, a, .y)",
        "._u.-v.9w",
        "div div div",
    ],
    *[
        'input[type="tel"]',
        "a[href^='/'], [name]",
        "li:nth-child(2)",
        "div > :nth-child(odd)",
        "div:not(.image) a",
    ],
]
THEME_SIZES = {2: {"gap": "2rem"}, 3: {"gap": ".5em"}, 4: {"gap": "wide"}}
# Timestamps near midnight, a DST transition, and the cutoff dates for loads and training periods.
TIMESTAMPS = [
    datetime(2025, 3, day, hour, 59, 55)
    for day, hour in [(9, 1), (9, 2), (16, 23), (23, 23), (27, 9)]
]
ARRIVAL_DELAYS = [
    *[ms(n) for n in (0, 0.001, 900, 5000, 300_000, 600_000)] * 4,
    ms(-1),
    ms(600_000.001),
    timedelta(days=8),
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    logs = {
        "file_changes": [
            _make_file_change(random, change_id) for change_id in range(150)
        ],
        "reorder_calls": [_make_call(random, call_id) for call_id in range(300)],
        "page_views": [
            _make_page_view(random, view_id)
            for view_id in range(1, 300)
            if view_id != 7
        ],
        "ui_events": _make_events(random),
        "form_fields": [
            _make_form_field(random, form_id, pos)
            for form_id in range(120)
            for pos in range(random.randint(1, 9))
        ],
    }
    return {
        "sites": [_make_site(random, site_id) for site_id in range(1, 9)],
        "site_files": _make_files(random),
        "pages": [
            {"page_id": page_id, "html": _make_page(random, [])}
            for page_id in range(15)
        ],
        "breakpoints": _make_breakpoints(random),
        "style_decls": [_make_declaration(random, decl_id) for decl_id in range(600)]
        + _make_padding_declarations(first_id=600),
        "prefix_terms": [
            {"term": term, "applies_to": "property"}
            for term in ("flex", "transition", "flex")
        ]
        + [
            {"term": term, "applies_to": "value"}
            for term in ("flex", "grab", "grabbing")
        ],
        "layout_blocks": [_make_block(random, block_id) for block_id in range(1, 260)],
        "panel_options": [
            {
                "site_id": site_id,
                "reset_forms": reset_forms,
                "reset_scroll": reset_scroll,
            }
            for site_id, (reset_forms, reset_scroll) in enumerate(
                product([True, False, None], repeat=2), 1
            )
        ],
        "form_places": [
            {"form_id": n, "in_panel": random.choice([True, True, False, None])}
            for n in range(100)
        ],
        **{
            name: rows + random.choices(rows, k=len(rows) // 8)
            for name, rows in logs.items()
        },
    }


def _choose_values(random: Random, **options: list) -> dict:
    return {name: random.choice(values) for name, values in options.items()}


def _make_site(random: Random, site_id: int) -> dict:
    flags = [True] if site_id < 5 else [True, False, None]
    panel = _choose_values(
        random, panel_id=["menu", "menu", "", None], delay_ms=[None, 0, 300, 2**31 - 1]
    )
    panel |= _choose_values(
        random,
        hide_on_click=[*flags, site_id == 1],
        hide_on_escape=flags,
        hide_on_swipe=flags,
    )
    panel["side"] = [None, "left", "right", "top", "bottom", "Left"][site_id % 6]
    theme = {
        "palette": {"ink": "#000", "é": "", "Z": None},
        "size": THEME_SIZES.get(site_id, {}),
        "font": None,
    }
    gutters = _choose_values(
        random, gutter_cols=[None, 0.0, -1.0, 2.5], gutter_rows=[None, 0.0, 0.3]
    )
    optional_fields = {"panel": panel, "theme": theme} if site_id != 6 else {}
    return {
        "site_id": site_id,
        "host": f"site{site_id}.example",
        **gutters,
        **optional_fields,
    }


def _make_files(random: Random) -> list[dict]:
    contents = {}
    for site_id in sorted(set(SITE_IDS)):
        for path in PAGE_PATHS + OTHER_PATHS + STYLESHEET_PATHS:
            if random.random() < 0.8:
                contents[site_id, path] = _make_content(random, path)
    # Add long chains of pages and stylesheets, with a few back edges, to produce multi-hop paths and cycles.
    scroll_links = "".join(
        f"<a class='x scrolly' href='{href}'>go</a>"
        for href in ("#a", "#b", "#B", "#", "a")
    )
    contents[1, "index.html"] = (
        f"<a href=c0.html id=a>on</a>{scroll_links}<p id=b><br id=b><a id='' class=scr&#111;lly>"
    )
    for n in range(18):
        back_links = [f"c{n - random.randint(1, 3)}.html"] if n % 4 == 3 else []
        contents[1, f"c{n}.html"] = "".join(
            f"<p><a href={href}>on</a>" for href in [f"c{n + 1}.html", *back_links]
        )
        contents[1, f"c{n}.css"] = (
            f"@import 'c{(n + 1) % 18}.css'; @import 'c{n + 2}.css';"
        )
    ids = random.sample(range(1000), len(contents))
    return [
        {
            "file_id": file_id,
            "site_id": site_id,
            "path": path,
            "modified_at": TIMESTAMPS[2],
            "content": content,
        }
        | _choose_values(random, size_bytes=[None, 0, 700, 2**40])
        for file_id, ((site_id, path), content) in zip(ids, contents.items())
    ]


def _make_content(random: Random, path: str) -> str | None:
    if path.endswith(".css"):
        templates = [
            '@import "{}";',
            "@import\n'{}' print;",
            "@import url( {} );",
            '@import url("{}");',
        ]
        templates += ["/*@import '{}';*/"]
        urls = [
            "m.css",
            "/n.css?v=2",
            "../m.css",
            "/d/o.css",
            "e/p.css",
            "/p.jpg",
            "https://x.example/m.css",
        ]
        return "\n".join(
            random.choice(templates).format(url)
            for url in random.choices(urls, k=random.randint(0, 4))
        )
    if path.endswith(".svg"):
        return random.choice(
            [None, "", '<svg a="%3C#é">\n{x;&}</svg>', "../../../a ../../../../"]
        )
    return _make_page(random, PAGE_PATHS) if path.lower().endswith(".html") else None


def _make_element(
    random: Random,
    name: str,
    inner: str | None,
    optional_end: bool = False,
    /,
    **options: list,
) -> str:
    """Render an HTML element with random casing, quoting and attribute values; void if ``inner`` is None."""
    apply_case = random.choice([str.lower, str.lower, str.upper])
    attrs = ""
    for attribute, value in _choose_values(random, **options).items():
        if value is not None:
            quote = random.choice(['"', "'", "" if value.isalnum() else '"'])
            attrs += f" {apply_case(attribute.strip('_').replace('_', '-'))}={quote}{value.replace('&', '&amp;')}{quote}"
    omit_end = inner is None or (optional_end and random.random() < 0.5)
    return f"<{apply_case(name)}{attrs}>{inner or ''}" + (
        "" if omit_end else f"</{apply_case(name)}>"
    )


def _make_text(random: Random) -> str:
    fragments = ["", "one", " two\n\t", "&amp;lt; &nbsp;", "&#233;&#x2192;🌿", "1 < 2"]
    fragments += ["<b>bold</b>", "<!-- <i> -->", "<br>"]
    return "".join(random.choices(fragments, k=2))


def _make_anchor(random: Random, inner: str | None = None) -> str:
    image = _make_element(
        random, "img", None, src=[None, "", "/p.jpg", "r.webp", "#x"], alt=["a > b"]
    )
    inner = inner or random.choice(
        [
            _make_text(random),
            image,
            f"<span>{image}</span>",
            f"<i></i>{image}<img src=late.png>",
        ]
    )
    targets = [None, None, "", "_blank", "_BLANK"]
    return _make_element(
        random,
        "a",
        inner,
        href=[None, *HREFS],
        target=targets,
        name=[None] * 8 + ["s2"],
    )


def _make_html_list(random: Random, depth: int) -> str:
    items = ""
    for _ in range(random.randint(1, 3)):
        card = random.choice(
            [None, None, f"<h3>{_make_text(random)}</h3><p>{_make_text(random)}</p>"]
        )
        nested = (
            _make_html_list(random, depth - 1)
            if depth and random.random() < 0.4
            else ""
        )
        items += _make_element(
            random,
            "li",
            _make_anchor(random, card) + nested,
            True,
            class_=[None, "book-item", "x book-item"],
        )
    return _make_element(random, "ul", items)


def _form(random: Random) -> str:
    common = {"name": [None, "", "n"], "placeholder": [None, "", "Type & go"]}
    controls = [
        _make_element(
            random,
            "input",
            None,
            type=[None, "", "PassWord", "password", "tel"],
            **common,
        )
        for _ in range(3)
    ]
    controls += [
        _make_element(random, "textarea", "x", **common),
        _make_element(random, "select", "<option>a<option>b", **common),
    ]
    return _make_element(
        random, "form", "".join(random.sample(controls, random.randint(0, 5)))
    )


def _make_block_markup(random: Random, depth: int) -> str:
    def make_div() -> str:
        inner = _make_anchor(random) + "".join(
            _make_block_markup(random, depth - 1) for _ in range(3 if depth else 0)
        )
        options = {
            "class_": CLASSES,
            "id": [None, None, "s1", "s2"],
            "data_position": [None, "", "top left"],
        }
        return _make_element(
            random, "div", inner + random.choice(["", "<img src=/d/q.PNG>"]), **options
        )

    factories = [
        make_div,
        make_div,
        lambda: _make_element(
            random, "nav", _make_html_list(random, 2), id=[None, "menu", "s1"]
        ),
        lambda: "<nav><a> Home\n</a><ul><li><a>A</a></ul></nav>",
        lambda: _make_element(random, f"h{random.randint(1, 6)}", _make_text(random)),
        lambda: "<section>"
        + _make_element(random, "p", _make_text(random) + _make_anchor(random), True)
        + "<p>end</section>",
        lambda: _make_html_list(random, 1),
        lambda: _form(random),
        lambda: "<!-- <a href=a.html>x</a><A HREF='gone&amp;.html'>y</a><a href=''> -->",
        lambda: "<script>var s = '<nav><a href=no.html><h2></p><!-- <a href=no.html> -->';</script>",
    ]
    return random.choice(factories)()


def _make_page(random: Random, link_paths: list[str]) -> str | None:
    if random.random() < 0.12:
        return random.choice([None, "", " \n", "a > b { color: red }"])
    head = random.choice(
        ["", "<title></title>", "<title> A &amp;\n b </title><title>second</title>"]
    )
    for _ in range(3):
        names = [None, "Description", "keywords", "viewport"]
        head += _make_element(
            random,
            "meta",
            None,
            content=[None, "", " C "],
            name=names,
            charset=[None, None, "UTF-8"],
        )
    head += (
        _make_element(random, "link", None, href=[None, "", "m.css", "/m.css"])
        + "<style>h1 { content: '<h1>' }</style>"
    )
    body = "".join(_make_block_markup(random, 2) for _ in range(random.randint(0, 6)))
    body += "".join(
        f"<div><a href='/{path}'>go</a></div>"
        for path in link_paths
        if random.random() < 0.1
    )
    body += _make_element(
        random, "script", "", src=[None, "/assets/js/main.js?v=3", "assets/js/main.js"]
    )
    markup = f"<head>{head}</head>" + _make_element(
        random, "body", body, True, class_=[None, "is-preload", "x is-preload"]
    )
    page = "<!DOCTYPE html>" + _make_element(
        random, "html", markup, True, lang=[None, "", "de"]
    )
    return page + random.choice(["", "", "<!-- cut <a href=cut.html>off"])


def _make_file_change(random: Random, change_id: int) -> dict:
    paths = [
        *PAGE_PATHS[:3],
        "new.html",
        "p.jpg",
        "./x.html",
        None,
        "",
        "/a.html",
        "../a.html",
        "d//g.html",
        "d/",
    ]
    change = _choose_values(
        random,
        site_id=SITE_IDS,
        path=paths,
        change_kind=["put", "put", "put", "delete", "PUT", None],
    )
    changed_at = TIMESTAMPS[2] + ms(random.choice([-1, 0, 1, 1, 2]))
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + random.choice(ARRIVAL_DELAYS),
    }
    return {
        "change_id": change_id,
        **change,
        **timestamps,
        "size_bytes": change_id,
        "content": _make_page(random, []),
    }


def _make_breakpoints(random: Random) -> list[dict]:
    lower_bounds = [None, -(2**31), 0, 361, 481, 482, 700, 1153]
    upper_bounds = [None, 360, 480, 700, 1152, 1920, 2**31 - 1]
    raw_queries = [
        "print",
        "screen",
        "",
        "(orientation: portrait)",
        "all and (min-width: 481px) and (max-height: 700px)",
    ]
    raw_queries += [
        "(orientation: landscape) and (max-width: 1152px)",
        "(min-width:1px)",
        "(min-height: 700px)",
        "min-width",
    ]
    raw_queries += ["(min-width: 900px)"] * 2
    return [
        {"site_id": site_id, "origin": origin, "bp_name": name}
        | _choose_values(
            random,
            lo=lower_bounds,
            hi=upper_bounds,
            raw_query=raw_queries if name in RANGE_NAMES[-2:] else [None],
        )
        for site_id in (1, 2, 3, 4, 5, 8, 9)
        for origin in ("style", "script")
        for name in RANGE_NAMES
        if random.random() < 0.85 and (site_id, origin) != (3, "script")
    ]


def _make_declaration(random: Random, decl_id: int) -> dict:
    queries = [
        random.choice([">=", "<=", ">", "<", "!", "!", ""]) + random.choice(RANGE_NAMES)
        for _ in range(3)
    ]
    items = [
        "flex-start",
        "grabbing",
        "Flex",
        "ease easease",
        "",
        None,
        "red",
        "blue !important",
        f"{decl_id}px",
    ]
    items += ["inherit", "inherit", "INITIAL", "unset"]
    paths = [
        [],
        [None],
        [None, None],
        ["palette"],
        ["size"],
        ["font"],
        ["palette", "ink"],
        [None, "palette", "é"],
    ]
    paths += [
        ["palette", "Z"],
        ["palette", None],
        ["palette", "ink", "more"],
        ["nope", "ink"],
    ]
    return {"decl_id": decl_id} | _choose_values(
        random,
        site_id=SITE_IDS,
        selector=SELECTORS,
        queries=[
            None,
            [],
            [],
            queries[:1],
            queries[:1],
            queries[:2],
            queries,
            [queries[0], None],
            ["=>small"],
        ],
        keyframes=[None] * 10 + ["spin", ""],
        property=["flex", "Flex", "transition", "color", "font-size"],
        value_items=[
            None,
            *[random.choices(items, k=n) for n in (0, 1, 1, 1, 2, 3, 4)],
        ],
        token_path=[None] * 30 + paths,
        vendored=[True, True, False, None],
    )


def _make_padding_declarations(first_id: int) -> list[dict]:
    values = [
        {"value_items": items}
        for items in (
            ["3rem"],
            ["2rem", None],
            ["1.5em"],
            ["1rem", "2rem"],
            ["9px"],
            [],
        )
    ]
    values += [
        {"value_items": [value]}
        for value in ("0", "3rem 5%", "1px 2px 3em 4px !important", "auto")
    ]
    values += [{"token_path": [None, "size", "gap"], "value_items": ["7rem"]}]
    return [
        {
            "decl_id": decl_id,
            "site_id": site_id,
            "selector": "p",
            "property": "padding",
            **value,
        }
        for decl_id, (site_id, value) in enumerate(
            product((2, 3, 4, 5, 9), values), first_id
        )
    ]


def _make_block(random: Random, block_id: int) -> dict:
    tokens = [
        "col-1",
        "col-3",
        "col-4",
        "col-6",
        "col-12",
        "col-13",
        "col-04",
        "col-2-large",
        "col-5-small",
        "row",
    ]
    tokens += [
        "off-1",
        "off-11-medium",
        "off-2-xlarge",
        "imp",
        "imp-xsmall",
        "imp-huge",
        "rows",
        "xcol-7",
    ]
    tokens += ["row gtr-0", "gtr-25", "gtr-100", "gtr-200", "row gtr-uniform"]
    if block_id >= 250:
        parent_id = {250: 250, 251: 252, 252: 253, 253: 251, 254: 999}.get(
            block_id, block_id - 3
        )
    elif block_id > 210:
        parent_id = block_id - 1
    else:
        parent_id = (
            None
            if block_id < 5
            else random.choice([1, random.randrange(1, block_id), block_id // 9 + 1])
        )
    class_names = (
        "row"
        if block_id == 1
        else random.choice([" ", "\t\n"]).join(random.sample(tokens, 3))
    )
    fields = _choose_values(
        random, site_id=SITE_IDS, pos=[-1, 0, 0, 1, 5], pinned=[True, False, None]
    )
    return {
        "block_id": block_id,
        "parent_id": parent_id,
        "class_names": class_names if block_id % 17 else None,
        **fields,
    }


def _make_call(random: Random, call_id: int) -> dict:
    ts = TIMESTAMPS[0] + timedelta(minutes=random.randrange(90))
    block_id = random.randrange(random.choice([25, 60, 280]))
    to_front = random.choice([True, True, True, False, None])
    return {
        "call_id": call_id,
        "block_id": block_id,
        "ts": ts,
        "received_at": ts,
        "to_front": to_front,
    }


def _make_page_view(random: Random, view_id: int) -> dict:
    offset = ms(
        0
        if view_id < 30
        else random.choice([0, 0, 1_800_000, 3_600_000.001, 3_700_000])
    )
    started_at = TIMESTAMPS[view_id % len(TIMESTAMPS)] + offset
    return {
        "view_id": view_id,
        "started_at": started_at,
        "received_at": started_at + random.choice(ARRIVAL_DELAYS),
    } | _choose_values(
        random,
        site_id=SITE_IDS,
        visitor_id=[1, 1, None, random.randrange(40)],
        path=[None, "gone.html", *PAGE_PATHS],
        referrer_path=[None, *PAGE_PATHS[:3]],
        load_ms=[None, 0, 500, 4000, 2**31 - 1],
        width=VIEWPORT_WIDTHS,
        height=[None, 480.0, 700.0, 700.5],
        browser=["ie", "IE", None],
        mobile=[True, False, None],
        object_fit=[True, False, None],
    )


def _make_events(random: Random) -> list[dict]:
    gallery_events = [("click", "gallery_link")] * 3 + [
        ("click", "modal"),
        ("keypress", "modal"),
        *[("load", "modal")] * 2,
    ]
    touch_events = [
        ("touchstart", "panel"),
        *[("touchmove", "panel")] * 4,
        ("touchend", "panel"),
        ("click", "toggle"),
    ]
    panel_events = [
        *[("click", "toggle")] * 4,
        ("click", "body"),
        ("touchend", "body"),
        ("keydown", None),
    ]
    panel_events += [
        *[("click", "panel_link")] * 3,
        ("click", "nav_link"),
        ("resize", "window"),
        ("CLICK", None),
    ]
    events, ts_by_view = [], {}
    for _ in range(160):
        view_id = random.choice([1, random.randrange(2, 30)])
        site_id = random.choice([SITE_IDS[view_id % len(SITE_IDS)]] * 5 + [2])
        for kind, area in random.choices(
            random.choice([gallery_events, touch_events, panel_events]), k=12
        ):
            step = ms(
                random.choice([0, 0, 25, 125, 150, 275, 325, 599.999, 600, 600.001])
            )
            ts_by_view[view_id] = ts = (
                ts_by_view.get(view_id, TIMESTAMPS[view_id % len(TIMESTAMPS)]) + step
            )
            coordinates = (
                [100.0]
                if kind == "touchstart"
                else [100.0, 100.0, 119.5, 120.0, 49.5, 50.0, 150.0, 481.0]
            )
            details = _choose_values(
                random,
                gallery_no=[0] * 8 + [1, None],
                href=(
                    [f"{n}.jpg" for n in range(8)] * 6 + HREFS
                    if area == "gallery_link"
                    else [None, *HREFS[:7]]
                ),
                link_target=[None, "_blank", "_BLANK"],
                key_code=[27, 27, 13, None],
                x=coordinates * 9 + [None],
                y=coordinates * 9 + [None],
            )
            timestamps = {"ts": ts, "received_at": ts + random.choice(ARRIVAL_DELAYS)}
            events.append(
                {
                    "site_id": site_id,
                    "view_id": view_id,
                    "kind": kind,
                    "area": area,
                    **timestamps,
                    **details,
                }
            )
        ts_by_view[view_id] += random.choice(
            [ms(0), ms(0), ms(56_000), timedelta(minutes=7)]
        )
    ids = random.sample(range(10**6), len(events))
    return [{"event_id": event_id, **event} for event_id, event in zip(ids, events)]


def _make_form_field(random: Random, form_id: int, pos: int) -> dict:
    ts = TIMESTAMPS[form_id % len(TIMESTAMPS)] + ms(random.randrange(3))
    snapshot = {
        "form_id": form_id,
        "pos": pos,
        "site_id": SITE_IDS[form_id % len(SITE_IDS)],
        "view_id": form_id % 20,
    }
    timestamps = {"ts": ts, "received_at": ts + random.choice(ARRIVAL_DELAYS)}
    types = [
        *["text", "textarea", "password"] * 2,
        "email",
        "select",
        "checkbox",
        "radio",
        "submit",
        "reset",
        "TEXT",
    ]
    return {
        **snapshot,
        **timestamps,
        "form_event": ["load", "submit", "submit", "reset", "Submit"][form_id % 5],
    } | _choose_values(
        random,
        field_name=[
            None,
            "",
            "name",
            "name",
            "note",
            "pin-polyfill-field",
            "pin-polyfill-field\n",
        ],
        field_type=[None, *types],
        field_value=[None, "", " ", "Name", "Name", "name", "é🌿"],
        placeholder=[None, "", "Name", "Name"],
        default_value=[None, "", " ", "on"],
        checked=[None, "", "checked"],
        choices=[None, [], [None, "b"], ["a", "b"]],
    )
