"""Main text of web pages by deducing each site's template.

Pages of one host come from one template. Two kinds of tokens are counted over all pages of a host:
structural roles (a hash of the path of tags and classes down to a block) and texts at a role. Tokens with the
same occurrence vector, how often each page has them, form an equivalence class. Classes that cover
most of a host's pages with text belong to the template, so a broken page costs nothing. Texts that
such a page has once are fixed parts. Classes nested in these repeat within a page: their texts are
fixed when the class also holds a role, whose every block then reads the same. Repeated roles whose
texts are nearly all links are menus. What remains are slots.

A page with an article element gives all of its text, without the parts that tags and class names declare
as navigation, adverts, forms, notices or comments; any other page gives its slots without such parts.

Occurrence vectors are never built. A sum of hashes over (page, count) stands for each, so counting is
a partial aggregation and a host with a third of all pages is no special case.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.session import run_dir

#: Hosts with fewer pages have no template: all their texts would look fixed.
MIN_PAGES = 8
MENU_LINKS = 0.9
#: Share of a host's pages with text that a class of its template covers at least.
COVER = 0.8

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never part of an article.
CHROME_TAGS = frozenset("nav footer aside form button select option label dialog menu head iframe object svg canvas fieldset".split())
#: Words in class, id or role attributes that declare the same.
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus feedback footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget widgets".split())
ARTICLE_WORDS = frozenset("article articlebody main".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


@dataclass
class Block:
    """One block of text: its role, and whether an article or a declared side part encloses it."""

    role: str
    text: str
    link_chars: int
    article: bool
    chrome: bool
    named: tuple[int, ...] = ()


@dataclass
class _Open:
    tag: str
    role: str
    article: bool
    chrome: bool
    #: Numbers of the enclosing elements that only words in their attributes declare as side parts.
    named: tuple[int, ...] = ()


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def flush(self, at: _Open) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(at.role, text, min(self.link_chars, len(text)), at.article, at.chrome, at.named))
        self.parts, self.link_chars = [], 0


def read_blocks(source: str) -> list[Block]:
    """Text blocks of a page in order; unclosed and stray tags are tolerated."""
    page, stack, end, links = _Page(), [_Open("", "", False, False)], 0, 0
    articles: list[tuple[bool, bool, int, int, tuple[int, ...]]] = []
    for token in _TOKEN.finditer(source):
        text = source[end:token.start()]
        page.parts.append(text)
        page.link_chars += len(text) if links else 0
        end = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            page.parts.append(" ")
        if tag == "a":
            links = 0 if token[2] else 1
        if tag not in BLOCKS and tag not in CHROME_TAGS:
            continue
        page.flush(stack[-1])
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if stack[-1].tag == "p" or (tag in ("li", "dt", "dd", "tr", "td", "th") and stack[-1].tag == tag):
            stack.pop()
        names = " ".join(m[1].strip("\"'") for m in _NAMES.finditer(token[4])).lower()
        words = set(re.split(r"[^a-z0-9]+", names)) if names else set()
        above, article = stack[-1], tag in ("article", "main") or bool(ARTICLE_WORDS & set(names.split()))
        declared = tag in CHROME_TAGS or (tag == "header" and not above.article)
        side, named = bool(CHROME_WORDS & words), above.named
        if article and not (above.chrome or declared):
            articles.append((side, tag == "main" or "main" in names.split(), len(named), end, named))
        elif side and tag not in ("html", "body"):
            named = (*named, end)
        stack.append(_Open(tag, str(_token(above.role, tag, names)), above.article or article, above.chrome or declared, named))
    page.parts.append(source[end:])
    page.flush(stack[-1])
    # "has-sidebar" around the article names the layout; comments and teasers can be article elements too
    around = set(min(articles)[-1]) if articles else set()
    for block in page.blocks:
        block.chrome = block.chrome or not around.issuperset(block.named)
    return page.blocks


def _token(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each page with their counts; token 0 is the page root."""
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in ("host", "page", "token", "n", "chars", "link_chars")}
        for host, page, source in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
            blocks, chars, links = read_blocks(source or ""), Counter(), Counter()
            counts = Counter({0: 1} if blocks else {})
            for block in blocks:
                role = _token(block.role)
                counts[role] += 1
                chars[role] += len(block.text)
                links[role] += 0 if block.article else block.link_chars  # lists of links in an article are no menus
                counts[_token(block.role, block.text)] += 1
            for token, n in counts.items():
                for name, value in zip(rows, (host, page, token, n, chars[token], links[token]), strict=True):
                    rows[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.string() if k == "host" else pa.int64()) for k, v in rows.items()], list(rows))


def host_of(url: str = "url") -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """For each host its fixed texts and its menus, as lists of tokens."""
    found = pages.select(host_of().alias("host"), F.xxhash64("page_id", "url").alias("page"), "html").mapInArrow(
        _page_tokens, "host string, page long, token long, n long, chars long, link_chars long")
    tokens = found.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"),
        F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    root = tokens.where(F.col("token") == 0).select("host", F.col("pages").alias("all_pages")).where(F.col("all_pages") >= MIN_PAGES)
    common = F.col("pages") >= COVER * F.col("all_pages")
    menu = (F.col("chars") > 0) & (F.col("n") > F.col("pages")) & (F.col("link_chars") >= MENU_LINKS * F.col("chars"))
    classes = tokens.where("token != 0 AND pages > 1").join(root, "host").where(common | menu).groupBy("host", "vector").agg(
        F.collect_list(F.when(menu, F.col("token"))).alias("menus"), F.collect_list(F.when(common & (F.col("chars") == 0), F.col("token"))).alias("texts"),
        F.max(F.col("n") > F.col("pages")).alias("repeats"), F.max(F.col("chars") > 0).alias("has_role"))
    part = F.when(~F.col("repeats") | F.col("has_role"), F.concat("menus", "texts")).otherwise(F.col("menus"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list(part)).alias("template"))


def main_text(blocks: list[Block], template: set[int]) -> str:
    """The blocks of the article element joined by line ends; without one, the open slots of the template.

    Headings that all articles of a site have are part of them, however many pages the site has.
    """
    own = [b for b in blocks if not b.chrome]
    article = [b for b in own if b.article]
    return "\n".join(b.text for b in article or own if b.article or not {_token(b.role), _token(b.role, b.text)} & template)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(read_blocks(source or ""), set(template or ())) for source, template in zip(
            batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text, n_chars (code points).

    Pages without text, and NULL, give an empty text. Pages without a host share one template.
    """
    folder = folder or run_dir(pages.sparkSession, "site-templates")
    site_templates(pages).write.parquet(f"{folder}/templates")
    templates = pages.sparkSession.read.schema("host string, template array<long>").parquet(f"{folder}/templates")
    found = pages.select("page_id", "url", "html", host_of().alias("host")).join(templates, "host", "left")
    texts = found.select("page_id", "url", "html", "template").mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the pages table."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
