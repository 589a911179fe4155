"""Site specs: which elements of a saved page are product cards and where
each field's raw value may sit, in fallback order.

A spec is plain data.  The card rules are tried in order and the first one
that matches anything on the page gives the cards (nested matches
included).  Each field lists alternatives; an alternative is a path of steps
(each step a tuple of selectors, the first present one wins, searched among
the descendants of the previous step) plus what to read: ``tight`` text,
``loose`` text or ``attr:<name>``.  The extraction helper reports every
alternative's value (NULL when its element is absent); choosing among them is
done in Spark by the site's extraction job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from vitrina.operators.html import Sel


@dataclass(frozen=True)
class CardRule:
    """Cards are the elements matching ``sel``; with ``ancestor``, the nearest
    such ancestor of each match, de-duplicated by markup."""
    sel: Sel
    ancestor: Sel | None = None


@dataclass(frozen=True)
class SiteSpec:
    site: str
    cards: tuple
    fields: dict = field(default_factory=dict)


def one(sel: Sel, read: str) -> tuple:
    return (((sel,),), read)


def path(steps: tuple, read: str) -> tuple:
    return (steps, read)


def _div(**kw) -> Sel:
    return Sel(tags=("div",), **kw)


def _span(**kw) -> Sel:
    return Sel(tags=("span",), **kw)


def _img_attrs(sel: Sel, names: tuple) -> tuple:
    return tuple(one(sel, f"attr:{n}") for n in names)


# Real-estate board.  Tight text.
AVITO = SiteSpec("avito", cards=(
    CardRule(_div(cls="styles-root-Wm6wB")),
    CardRule(_div(attr=("data-marker", "bx-recommendations-block-item", "eq"))),
    CardRule(_div(cls_re="styles-item-")),
    CardRule(_span(string_re=r"\d+\s*[₽P]"), ancestor=_div(cls_re="styles-root|item")),
), fields={
    "name": (one(Sel(tags=("a",), cls_re="title|styles-module-root-cfrVG"), "tight"),
             one(Sel(tags=("h2",), attr=("itemprop", "name", "eq")), "tight")),
    "price": (one(_span(cls_re="price-"), "tight"),
              one(Sel(tags=("meta",), attr=("itemprop", "price", "eq")), "attr:content"),
              one(Sel(tags=("span", "p", "strong"), text_has=("₽", "\\d")), "tight")),
    "location": (one(_div(cls_re="geo-root"), "tight"),
                 one(Sel(tags=("p",), cls_re="geo"), "tight")),
    "img": _img_attrs(Sel(tags=("img",)), ("src", "data-src", "data-url", "srcset")),
})

# Electronics store.  Tight text; NULL when an element is absent.
DNS = SiteSpec("dns", cards=(
    CardRule(_div(cls="catalog-product")),
    CardRule(_div(cls="product-card")),
    CardRule(_div(attr=("data-product-id", None, "exists"))),
), fields={
    "name": (one(Sel(tags=("a",), cls="catalog-product__name"), "tight"),),
    "img": _img_attrs(Sel(tags=("img",), cls="catalog-product__image"), ("src", "data-src", "srcset")),
    "price": (one(_div(cls="product-buy__price"), "tight"),),
    "old_price": (one(_div(cls="product-buy__price-old"), "tight"),),
    "rating": (path(((_div(cls="catalog-product__rating"),), (Sel(tags=("b",)),)), "loose"),),
    "reviews_count": (path(((Sel(tags=("a",), cls="catalog-product__rating"),), (_span(),)), "tight"),),
    "availability": (one(_div(cls="product-buy__status"), "tight"),),
})

# Marketplace result fragments.  Loose text, first present.
OZON = SiteSpec("ozon", cards=(
    CardRule(_div(cls="jm2_25")),
    CardRule(_div(attr=("class", "jm2", "contains"))),
    CardRule(_div(attr=("class", "tile", "contains"))),
    CardRule(_div(attr=("data-testid", "tile", "eq"))),
    CardRule(_div(attr=("class", "product", "contains"))),
    CardRule(_div(attr=("class", "item", "contains"))),
    CardRule(_div(attr=("class", "card", "contains"))),
    CardRule(Sel(tags=("a",), attr=("class", "tile", "contains"))),
), fields={
    "img_ref": (one(Sel(tags=("img",), cls="jn5_25"), "attr:src"),
                one(Sel(tags=("img",), cls="a9i5_25"), "attr:src"),
                one(Sel(tags=("img",), cls="image"), "attr:src")),
    "name": (one(_span(cls="tsBody500Medium"), "loose"),
             one(Sel(tags=("a",), cls="tile-link"), "loose"),
             one(_div(cls="title"), "loose")),
    "price": (one(_span(cls="tsBodyControl400Small"), "loose"),
              one(_span(cls="price"), "loose"),
              one(_div(cls="price"), "loose")),
    "discount": (one(_span(cls="c3025-b4"), "loose"), one(_span(cls="discount"), "loose")),
    "price_discount": (one(_span(cls="c3025-a1"), "loose"), one(_span(cls="price-discount"), "loose")),
    "quantity": (path(((_div(cls="bq017-a"), _div(cls="stock")),
                       (_span(cls="tsBodyControl400Small"), _span())), "loose"),),
    "rating": (one(_span(cls="p6b18-a4"), "loose"), one(_span(cls="rating"), "loose")),
})

# Marketplace catalogue.  Loose text.
WILDBERRIES = SiteSpec("wildberries", cards=(
    CardRule(Sel(tags=("article",), cls="product-card")),
    CardRule(_div(cls="product-card")),
    CardRule(_div(attr=("data-name", "product", "eq"))),
    CardRule(Sel(cls_re="card")),
), fields={
    "name": (one(_span(cls="product-card__name"), "loose"),
             one(Sel(tags=("a",), cls="product-card__name"), "loose"),
             one(_span(cls="goods-name"), "loose"),
             one(_div(cls="product-name"), "loose"),
             one(Sel(tags=("a",), cls_re="name"), "loose")),
    "price_sell": (one(Sel(tags=("ins",), cls="price__lower-price"), "loose"),
                   one(_span(cls="price__lower-price"), "loose"),
                   one(_span(cls="price"), "loose"),
                   one(_span(cls_re="price"), "loose")),
    "sell": (one(_span(cls="percentage-sale"), "loose"),
             one(_span(cls="sale"), "loose"),
             one(_div(cls_re="sale|discount"), "loose")),
    "rating": (one(_span(cls="address-rate-mini"), "loose"),
               one(_span(cls="rating"), "loose"),
               one(_div(cls_re="rating"), "loose")),
    "rating_count": (one(_span(cls="product-card__count"), "loose"),
                     one(_span(cls="count"), "loose"),
                     one(_span(cls_re="count|reviews"), "loose")),
    "img": _img_attrs(Sel(tags=("img",)), ("src", "data-src")),
})

# Electronics store snippets (also used for the yandex result grid).  Loose text.
CITILINK = SiteSpec("citilink", cards=(
    CardRule(_div(cls="e1k9rx9o0")),
    CardRule(_div(attr=("data-meta-name", "ProductVerticalSnippet", "eq"))),
), fields={
    "name": (one(Sel(tags=("a",), cls="app-catalog-n3i2jz-Anchor--Anchor-Anchor--StyledAnchor"), "loose"),
             one(Sel(tags=("a",), attr=("data-meta-name", "Snippet__title", "eq")), "loose")),
    "price": (one(_span(cls="e4ahr150"), "loose"),
              one(_span(attr=("data-meta-price", None, "exists")), "loose")),
    "rating": (one(_div(cls="e14046d20"), "loose"),),
    "img": (one(Sel(tags=("img",), cls="eikooao0"), "attr:src"),),
})

# Procurement registry: entries and the first link carrying a registry number.
PROCUREMENT = SiteSpec("procurement", cards=(
    CardRule(Sel(cls="registry-entry__header-mid")),
), fields={
    "href": (one(Sel(attr=("href", "regNumber=", "contains")), "attr:href"),),
})

SPECS = {s.site: s for s in (AVITO, DNS, OZON, WILDBERRIES, CITILINK, PROCUREMENT)}

# Class token of the search-results container of cropped result pages.
RESULT_CONTAINERS = {"ozon": "search_a5b", "yandex": "SearchPage-Products"}
