"""Tree rules of the per-page HTML helper (no Spark needed)."""

from __future__ import annotations

from vitrina.operators import html as H


def texts(doc, sel=H.Sel()):
    return [H.tight_text(n) for n in H.find_all(H.parse(doc), sel)]


def test_tight_and_loose_text():
    a = H.find(H.parse("<a> Big <b>PC</b> </a>"), H.Sel(tags=("a",)))
    assert (H.tight_text(a), H.loose_text(a)) == ("BigPC", "Big PC")


def test_text_runs_and_comments():
    assert texts("<span>a < b</span>") == ["a < b"]
    assert texts("<p>x <!-- note --> y</p>") == ["xy"]
    assert texts("<b>1 &amp; 2 &lt;3&gt;</b>") == ["1 & 2 <3>"]


def test_unclosed_and_stray_tags():
    root = H.parse("<div class='c'><p>one<p>two</div><b>after")
    div = H.find(root, H.Sel(cls="c"))
    assert H.tight_text(div) == "onetwo"
    assert [n.tag for n in H.descendants(div)] == ["p", "p"]
    assert H.find(root, H.Sel(tags=("b",))).parent is root
    root = H.parse("<div>a</span>b</div>")
    assert H.tight_text(H.find(root, H.Sel(tags=("div",)))) == "ab"


def test_void_elements_and_scripts():
    root = H.parse("<div><img src='x'><br>t<script>var s = '<p>' + '</p>';</script></div>")
    div = H.find(root, H.Sel(tags=("div",)))
    assert [n.tag for n in H.descendants(div)] == ["img", "br", "script"]
    assert H.tight_text(div) == "t"


def test_selectors():
    root = H.parse('<div class="x styles-item-1" data-a="v"><span class="price-1">5</span>'
                   '<span>7 ₽</span></div><a class="tile-link big">n</a>')
    assert texts("<i></i>") == [""]
    assert H.find(root, H.Sel(cls_re="styles-item-")).tag == "div"
    assert H.find(root, H.Sel(attr=("data-a", None, "exists"))).tag == "div"
    assert H.find(root, H.Sel(tags=("a",), attr=("class", "tile", "contains"))).tag == "a"
    assert H.find(root, H.Sel(tags=("span",), string_re=r"\d+\s*[₽P]")).children == ["7 ₽"]
    assert H.tight_text(H.find(root, H.Sel(tags=("span",), text_has=("₽", "\\d")))) == "7 ₽"


def test_attribute_references_follow_html5():
    a = H.find(H.parse('<a href="?x=1&regNumber=5&amp;y=2&copy;">t</a>'), H.Sel(tags=("a",)))
    assert a.attrs["href"] == "?x=1&regNumber=5&y=2©"
    assert H.unescape_attribute("&reg &reg;x &amp=") == "® ®x &amp="


def test_inner_markup_of_unclosed_container():
    html = '<b>x<div class="r"><i>1</i><div class="r">2</div>'
    node = H.find(H.parse(html), H.Sel(cls="r"))
    assert H.inner_markup(html, node) == '<i>1</i><div class="r">2</div>'


def test_quotes_comments_and_bare_values():
    root = H.parse('<!-- <p>no</p> --><a title="1 > 0" href=x/y/>in</a><b data-x=\'"\'>"q" < 5</b><i class=A/>after')
    a, b, i = H.descendants(root)
    assert (a.attrs, H.tight_text(a)) == ({"title": "1 > 0", "href": "x/y/"}, "in")
    assert (b.attrs, b.children) == ({"data-x": '"'}, ['"q" < 5'])
    assert i.classes == ["A/"] and H.parse("<P CLASS='a  b'/>x").children[1] == "x"


def test_template_text_and_unclosed_script():
    root = H.parse("<template>t<b>kept</b></template><p>x<script>if (a < b) { '<p>y</p>'")
    assert H.tight_text(root) == "keptx" and [n.tag for n in H.descendants(root)] == ["template", "b", "p", "script"]
