"""HTML tags and CSS class names that identify the parts of a web page."""

# Maps each page part to its landmark tags and commonly used class names.
PAGE_PARTS = {
    "menu": (
        "nav",
        "breadcrumb breadcrumbs links main-menu menu nav navbar navigation pager pagination tabs toolbar",
    ),
    "header": (
        "header",
        "brand hdr head header logo masthead site-header top top-bar topbar",
    ),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer ftr imprint legal site-footer",
    ),
    "sidebar": (
        "aside",
        "aside complementary more popular rail recommended related related-posts side sidebar widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookie-banner cookies disclaimer gdpr modal notice overlay popup",
    ),
    "advert": (
        "aside",
        "ad ad-slot ads adsense advert advertisement advertising banner promo sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "sharing": ("aside", "follow share sharing social social-links tags"),
    "comments": (
        "",
        "comment comment-list comments discussion feedback replies reply responses thread",
    ),
    "article": (
        "article main",
        "article article-body content entry entry-content main post post-body story text",
    ),
    "neutral": (
        "section",
        "block body box col container content grid inner item layout page row text wrap wrapper",
    ),
}


def _steps(part: str) -> frozenset[str]:
    tags, class_names = PAGE_PARTS[part]
    return frozenset(
        [*tags.split(), *(f".{class_name}" for class_name in class_names.split())]
    )


# Tag path segments that indicate an article, and those that indicate boilerplate (any other non-neutral part).
ARTICLE_TAGS = _steps("article")
BOILERPLATE_TAGS = frozenset().union(
    *(_steps(part) for part in PAGE_PARTS if part not in ("article", "neutral"))
)
