import re
import string
from collections import Counter, defaultdict
from types import SimpleNamespace

from siteloom.plans.sql import get_sql_statements
from tests.expected.documents import WHITESPACE, Document, hosted_pages, resolve_url
from tests.expected.pages import find_nav_anchors
from tests.support.tables import grouped

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _index_files_by_path(tables):
    return {(file.site_id, file.path): file for file in tables.rows("site_files")}


def _extract_urls(page, *tags):
    return [
        node["href" if node.tag in ("a", "link") else "src"]
        for node in page.html.find(*tags)
    ]


def _resolve_targets(page, *tags, skip=(None,)):
    urls = _extract_urls(page, *tags)
    return [
        target
        for url in urls
        if url not in skip and (target := resolve_url(page.path, url)) is not None
    ]


def broken_references(tables):
    files = _index_files_by_path(tables)
    for page in hosted_pages(tables):
        for target, count in Counter(
            _resolve_targets(page, "a", "link", "img", "script")
        ).items():
            if (page.site_id, target) not in files:
                yield page.file_id, target, page.site_id, count


def dangling_fragments(tables):
    pages = {(page.site_id, page.path): page for page in hosted_pages(tables)}
    valid_fragments = {
        key: {node["id"] for node in page.html.find()}
        | {a["name"] for a in page.html.find("a")}
        | {"", "top"}
        for key, page in pages.items()
    }
    counts = Counter()
    for page in pages.values():
        for href in (
            a["href"].strip(WHITESPACE) for a in page.html.find("a") if a["href"]
        ):
            key, fragment = (
                page.site_id,
                resolve_url(page.path, href),
            ), href.partition("#")[2]
            if key in pages and fragment not in valid_fragments[key]:
                counts[page.file_id, pages[key].file_id, fragment] += 1
    return [(*key, count) for key, count in counts.items()]


def unused_media_files(tables):
    referenced = {
        (p.site_id, target)
        for p in hosted_pages(tables)
        for target in _resolve_targets(p, "a", "link", "img", "script")
    }
    for key, file in _index_files_by_path(tables).items():
        if key not in referenced and file.path.lower().endswith(
            (".jpg", ".jpeg", ".gif", ".png", ".webp", ".mp4")
        ):
            yield file.file_id, *key, file.size_bytes


def page_weight(tables):
    files = _index_files_by_path(tables)
    for page in hosted_pages(tables):
        targets = set(_resolve_targets(page, "link", "img", "script", skip=(None, "")))
        assets = [files.get((page.site_id, target)) for target in targets]
        n_bytes = sum(file.size_bytes or 0 for file in [page, *assets] if file)
        yield page.file_id, len(assets), assets.count(None), n_bytes


def external_link_hosts(tables):
    links_by_host = defaultdict(list)
    for page in hosted_pages(tables):
        for a in page.html.find("a"):
            if url_match := re.match(
                r"(?:https?:)?//([^/?#]*)", (a["href"] or "").translate(ASCII_LOWER)
            ):
                host = re.sub(r":\d*$", "", url_match[1].rpartition("@")[2])
                links_by_host[host].append(
                    (page.file_id, page.site_id, a["target"] == "_blank")
                )
    for host in links_by_host.keys() - {""}:
        file_ids, site_ids, new_window_flags = zip(*links_by_host[host])
        yield host, len(file_ids), len(set(file_ids)), len(set(site_ids)), sum(
            new_window_flags
        )


def commented_out_links(tables):
    active_links, commented_links = set(), defaultdict(list)
    for page in hosted_pages(tables):
        active_links |= {(page.site_id, a["href"]) for a in page.html.find("a")}
        for a in (
            a
            for comment in page.document.comments
            for a in Document(comment).html.find("a")
            if a["href"]
        ):
            commented_links[page.site_id, a["href"]].append(page.file_id)
    return [
        (*key, len(file_ids), len(set(file_ids)), key in active_links)
        for key, file_ids in commented_links.items()
    ]


def stuck_preload_pages(tables):
    files = _index_files_by_path(tables)
    views = grouped(tables.rows("page_views"), "site_id path")
    script_path = "assets/js/main.js"
    for page in hosted_pages(tables):
        includes_script = script_path in _resolve_targets(page, "script")
        if "is-preload" in page.document.body.classes and not (
            includes_script and (page.site_id, script_path) in files
        ):
            reason = "file_missing" if includes_script else "not_included"
            yield page.file_id, page.site_id, reason, len(
                views[page.site_id, page.path]
            )


def nav_click_through(tables):
    views = grouped(tables.rows("page_views"), "site_id path")
    events = tables.rows("ui_events")
    click_counts = Counter(
        (e.view_id, e.href)
        for e in events
        if e.kind == "click" and e.area in ("nav_link", "panel_link")
    )
    for page in hosted_pages(tables):
        for href in {a["href"] for a in find_nav_anchors(page.html)} - {None, "", "#"}:
            counts = [
                click_counts[view.view_id, href]
                for view in views[page.site_id, page.path]
            ]
            n_clicked_views = sum(n > 0 for n in counts)
            yield page.file_id, href, len(counts), sum(counts), n_clicked_views, (
                n_clicked_views / len(counts) if counts else None
            )


def _build_site_graphs(tables):
    for site_id, pages in grouped(hosted_pages(tables), "site_id").items():
        ids_by_path = {page.path: page.file_id for page in pages}
        graph = {
            page.file_id: set(map(ids_by_path.get, _resolve_targets(page, "a")))
            - {None, page.file_id}
            for page in pages
        }
        yield site_id, ids_by_path.get("index.html"), graph


def shortest_path_lengths(graph, origin):
    """Return the length of the shortest non-empty path to each node reachable from ``origin``."""
    distances, queue = {}, [(origin, 0)]
    for node, distance in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distance + 1
                queue.append((neighbor, distance + 1))
    return distances


def page_click_depth(tables):
    for site_id, home_page, graph in _build_site_graphs(tables):
        depths = shortest_path_lengths(graph, home_page) | {home_page: 0}
        for page in graph:
            depth = depths.get(page)
            predecessors = [
                source
                for source in graph
                if page in graph[source] and depth and depths.get(source) == depth - 1
            ]
            yield page, site_id, depth, min(predecessors, default=None)


def page_link_rank(tables):
    for site_id, _, graph in _build_site_graphs(tables):
        scores = dict.fromkeys(graph, 1 / len(graph))
        for _ in range(20):
            contributions = Counter()
            for page, targets in graph.items():
                for target in targets or graph:
                    contributions[target] += scores[page] / len(targets or graph)
            scores = {
                page: 0.15 / len(graph) + 0.85 * contributions[page] for page in graph
            }
        yield from ((page, site_id, score) for page, score in scores.items())


def page_link_components(tables):
    for site_id, home_page, graph in _build_site_graphs(tables):
        reachable = {
            page: shortest_path_lengths(graph, page).keys() | {page} for page in graph
        }
        for page in graph:
            component = {other for other in reachable[page] if page in reachable[other]}
            yield page, site_id, min(component), len(component), home_page in component


def _extract_imports(contents):
    imports = {}
    for (site_id, path), content in contents.items():
        if path.endswith(".css"):
            text = re.sub(r"/\*.*?(\*/|$)", " ", content or "", flags=re.DOTALL)
            matches = re.findall(r"""@import\s+(?:url\((.*?)\)|(".*?"|'.*?'))""", text)
            targets = {
                resolve_url(path, "".join(groups).strip().strip("'\""))
                for groups in matches
            } - {None}
            imports[site_id, path] = {(site_id, target) for target in targets}
    return imports


def stylesheet_import_closure(tables):
    files = _index_files_by_path(tables)
    imports = _extract_imports({key: file.content for key, file in files.items()})
    for key in imports:
        for target, hops in shortest_path_lengths(imports, key).items():
            yield files[key].file_id, target[1], hops, target in files


def _get_file_versions(tables):
    """Return each file's versions as (valid_from, change_id, deleted) tuples, oldest first."""
    versions = defaultdict(list)
    _, rows = tables.sql(
        f"FROM ({get_sql_statements()['file_version_history']}) ORDER BY version_no"
    )
    for site_id, path, _, valid_from, _, change_id, deleted, _ in rows:
        versions[site_id, path].append((valid_from, change_id, deleted))
    return versions


def dead_link_clicks(tables):
    versions = _get_file_versions(tables)
    views = {
        view.view_id: view
        for view in tables.rows("page_views")
        if view.path is not None
    }
    for click in tables.rows("ui_events"):
        view = views.get(click.view_id)
        if (
            view
            and click.href
            and click.kind == "click"
            and click.area in ("nav_link", "panel_link", "gallery_link")
        ):
            target = resolve_url(view.path, click.href)
            deleted_flags = [
                deleted
                for valid_from, _, deleted in versions[view.site_id, target]
                if valid_from <= click.ts
            ]
            if target not in (None, view.path) and (
                not deleted_flags or deleted_flags[-1]
            ):
                reason = "deleted" if deleted_flags else "not_published"
                yield click.event_id, view.view_id, view.site_id, click.ts, target, reason


def asset_change_impact(tables):
    versions = _get_file_versions(tables)
    files = _index_files_by_path(tables)
    content_by_change = {
        change.change_id: change.content for change in tables.rows("file_changes")
    }
    current_contents = {
        key: files[key].content if change_id is None else content_by_change[change_id]
        for key, (*_, (_, change_id, deleted)) in versions.items()
        if not deleted
    }
    imports = _extract_imports(current_contents)
    for (site_id, path), content in current_contents.items():
        page = SimpleNamespace(
            path=path, html=Document(content if path.endswith(".html") else "").html
        )
        direct_assets = [
            (site_id, target)
            for target in _resolve_targets(
                page, "link", "img", "script", skip=(None, "")
            )
        ]
        for asset, hops in shortest_path_lengths(
            {**imports, "page": direct_assets}, "page"
        ).items():
            if change_times := [
                valid_from
                for valid_from, change_id, _ in versions.get(asset, [])
                if change_id is not None
            ]:
                yield site_id, path, asset[1], max(change_times), hops - 1


def site_link_repair(tables):
    case_variants = defaultdict(list)
    for site_id, path in _index_files_by_path(tables):
        case_variants[site_id, path.translate(ASCII_LOWER)].append(path)
    for page in hosted_pages(tables):
        urls = _extract_urls(page, "a", "link", "img", "script")
        for pos, url in enumerate(
            url.strip(WHITESPACE) for url in urls if url is not None
        ):
            target, (path, query_and_fragment) = (
                resolve_url(page.path, url),
                re.match("(?s)([^?#]*)(.*)", url).groups(),
            )
            matches = (
                case_variants[page.site_id, target.translate(ASCII_LOWER)]
                if path and target is not None
                else []
            )
            # Resolve as if the site were in a subdirectory to detect paths that traverse above its root.
            nested_target = resolve_url(
                f"top/{page.path}", f"/top{path}" if path.startswith("/") else path
            )
            if (
                not nested_target.startswith("top/")
                if target in matches
                else len(matches) == 1
            ):
                reason, correct_path = (
                    ("above_root", target)
                    if target in matches
                    else ("wrong_case", matches[0])
                )
                suffixes = [
                    correct_path[n:]
                    for n in range(len(correct_path))
                    if f"/{correct_path}"[n] == "/"
                ]
                candidates = [
                    prefix + suffix
                    for prefix in ["./", *["../" * n for n in range(9)]]
                    for suffix in suffixes
                ]
                valid_urls = [
                    candidate
                    for candidate in candidates
                    if resolve_url(f"top/{page.path}", candidate)
                    == f"top/{correct_path}"
                ]
                yield page.file_id, pos, reason, url, min(
                    valid_urls, key=len
                ) + query_and_fragment
