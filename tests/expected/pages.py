from collections import Counter, defaultdict

from tests.expected.documents import (
    HEADING_TAGS,
    Document,
    Node,
    collapse_whitespace,
    hosted_pages,
)
from tests.support.tables import grouped


def find_nav_anchors(root):
    return [
        a
        for a in root.find("a")
        if any(ancestor.tag == "nav" for ancestor in a.ancestors)
    ]


def list_depth(anchor):
    return max(sum(ancestor.tag == "li" for ancestor in anchor.ancestors) - 1, 0)


def nav_links(tables):
    for page in hosted_pages(tables):
        for pos, a in enumerate(find_nav_anchors(page.html)):
            yield page.file_id, pos, list_depth(a), a["href"] or None, a[
                "target"
            ] or None, a.text


def navigable_links(tables):
    corpus = [("hosted", page.file_id, page.html) for page in hosted_pages(tables)]
    corpus += [
        ("crawled", page.page_id, Document(page.html).html)
        for page in tables.rows("pages")
    ]
    for source, page_id, root in corpus:
        for pos, a in enumerate(find_nav_anchors(root)):
            nav = next(ancestor for ancestor in a.ancestors if ancestor.tag == "nav")
            if a["href"] not in (None, "", "#", "#" + (nav["id"] or "")):
                yield source, page_id, pos, a["href"], (
                    "new_window" if a["target"] == "_blank" else "same_window"
                )


def nav_menu_render(tables):
    for page in hosted_pages(tables):
        rendered_links = []
        for a in find_nav_anchors(page.html):
            depth = list_depth(a)
            attrs = "".join(
                f' {name}="{a[name]}"' for name in ("target", "href") if a[name]
            )
            rendered_links.append(
                f'<a class="link depth-{depth}"{attrs}><span class="indent-{depth}"></span>{a.text}</a>'
            )
        yield page.file_id, page.site_id, len(rendered_links), "".join(rendered_links)


def nav_consistency(tables):
    for site_id, pages in grouped(hosted_pages(tables), "site_id", "file_id").items():
        files_by_menu = defaultdict(list)
        for page in pages:
            anchors = [a for nav in page.html.find("nav")[:1] for a in nav.find("a")]
            if anchors:
                files_by_menu[
                    tuple((list_depth(a), collapse_whitespace(a.text)) for a in anchors)
                ].append(page.file_id)
        for file_ids in files_by_menu.values():
            baseline_ids = max(files_by_menu.values(), key=len)
            yield from (
                (
                    file_id,
                    site_id,
                    len(file_ids),
                    baseline_ids[0],
                    file_ids is not baseline_ids,
                )
                for file_id in file_ids
            )


def media_links(tables):
    for page in hosted_pages(tables):
        galleries = [node for node in page.html.find() if "gallery" in node.classes]
        anchor_galleries = [
            (a, [ancestor for ancestor in a.ancestors if "gallery" in ancestor.classes])
            for a in page.html.find("a")
        ]
        for pos, (a, enclosing_galleries) in enumerate(
            pair for pair in anchor_galleries if pair[1]
        ):
            if (a["href"] or "").endswith((".jpg", ".gif", ".png", ".mp4")):
                yield page.file_id, pos, galleries.index(enclosing_galleries[0]), a[
                    "href"
                ], a["href"][-3:]


def image_refs(tables):
    for page in hosted_pages(tables):
        images = []
        for node in page.html.find():
            sources = [child["src"] for child in node.children if child.tag == "img"]
            if sources and node.tag == "a" and "gallery" in node.parent.classes:
                images.append(("gallery", sources[0], "center"))
            elif (
                sources
                and "image" in node.classes
                and node["data-position"] is not None
            ):
                images.append(("image", sources[0], node["data-position"]))
        for pos, (kind, src, css_position) in enumerate(images):
            yield page.file_id, pos, kind, src, css_position, (
                None if src is None else f'url("{src}")'
            )


def page_metadata(tables):
    for page in hosted_pages(tables):
        meta_tags = page.html.find("meta")
        title = next(
            (collapse_whitespace(node.text) for node in page.html.find("title")), None
        )
        charset = next(
            (meta["charset"] for meta in meta_tags if meta["charset"] is not None), None
        )
        content_by_name = {
            (meta["name"] or "").lower(): meta["content"]
            for meta in reversed(meta_tags)
        }
        yield page.file_id, title, page.html["lang"], charset, *map(
            content_by_name.get, ("description", "keywords", "viewport")
        )


def page_outline(tables):
    def collect_sections(node, sections):
        for child in node.contents:
            if not isinstance(child, Node):
                sections[-1][1].append(child)
            elif child.tag in HEADING_TAGS:
                sections.append((child, []))
            else:
                collect_sections(child, sections)
        return sections

    for page in hosted_pages(tables):
        sections = collect_sections(page.html, [(None, [])])[1:]
        for pos, (heading, texts) in enumerate(sections):
            parent_pos = next(
                (i for i in reversed(range(pos)) if sections[i][0].tag < heading.tag),
                None,
            )
            yield page.file_id, pos, int(
                heading.tag[1]
            ), parent_pos, collapse_whitespace(heading.text), collapse_whitespace(
                "".join(texts)
            )


def page_element_tree(tables):
    for page in hosted_pages(tables):
        pos_by_node = {node: pos for pos, node in enumerate(page.document.body.find())}
        for node, pos in pos_by_node.items():
            tree_position = (
                pos_by_node.get(node.parent),
                len(node.ancestors) - 2,
                node.parent.children.index(node),
            )
            yield page.file_id, pos, node.tag, *tree_position, node["id"], node.classes


def catalog_cards(tables):
    for page in hosted_pages(tables):
        for pos, card in enumerate(
            li for li in page.html.find("li") if "book-item" in li.classes
        ):
            texts = (
                next((collapse_whitespace(node.text) for node in card.find(tag)), None)
                for tag in ("h3", "p")
            )
            yield page.file_id, pos, next(
                (a["href"] for a in card.find("a")), None
            ), *texts


def form_control_inventory(tables):
    for page in hosted_pages(tables):
        for form_no, form in enumerate(page.html.find("form")):
            for pos, control in enumerate(form.find("input", "textarea", "select")):
                control_type = (
                    (control["type"] or "text").lower()
                    if control.tag == "input"
                    else control.tag
                )
                polyfill_name = (
                    f"{control['name']}-polyfill-field"
                    if control_type == "password" and control["name"]
                    else None
                )
                yield page.file_id, form_no, pos, control_type, control[
                    "name"
                ], control["placeholder"], polyfill_name


def scroll_link_targets(tables):
    for page in hosted_pages(tables):
        nodes = [page.html, *page.html.find()]
        for pos, a in enumerate(
            node for node in nodes if node.tag == "a" and "scrolly" in node.classes
        ):
            target = next(
                (
                    node
                    for node in nodes
                    if node["id"] and a["href"] == f"#{node['id']}"
                ),
                None,
            )
            direction = target and (
                "down" if nodes.index(target) > nodes.index(a) else "up"
            )
            yield page.file_id, pos, a["href"], target and target.tag, direction


def image_fallback_traffic(tables):
    image_counts_by_file = Counter(image[0] for image in image_refs(tables))
    image_counts_by_path = {
        (page.site_id, page.path): image_counts_by_file[page.file_id]
        for page in hosted_pages(tables)
    }
    for (site_id, browser), views in grouped(
        tables.rows("page_views"), "site_id browser"
    ).items():
        fallback_counts = [
            image_counts_by_path.get((site_id, view.path), 0)
            for view in views
            if not view.object_fit
        ]
        yield site_id, browser, len(views), sum(n > 0 for n in fallback_counts), sum(
            fallback_counts
        )
