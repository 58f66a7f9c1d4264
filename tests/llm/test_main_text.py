"""Main text of pages with unusual markup."""

from newslake.llm.main_text import main_text

LONG = "The river rose in the night and the people of the town went to the hills with their animals, as they had done in the years before."


def test_options_without_end_tags_hide_only_their_list():
    page = f"<div><input list=x><datalist id=x><option value=a><option value=b>B</datalist><select><option>One<option>Two</select></div><article><p>{LONG}</article>"
    assert main_text(page) == LONG
    assert main_text(f"<article><select><option>One</select><p>{LONG}</p></article>") == LONG
    assert main_text(f"<div><select><option>One</div><article><p>{LONG}</article>") == LONG


def test_wrappers_named_after_furniture_keep_their_article():
    for name in ("content-sidebar-wrap", "has-sidebar", "with-header", "sidebar"):
        assert main_text(f'<div class="{name}"><main><p>{LONG}</main></div>') == LONG
        assert main_text(f'<div class="{name}"><main><p>{LONG}<div id="comments"><article>Nice!</article></div></main></div>') == LONG
    assert main_text(f'<div class="has-sidebar"><p>{LONG * 2}</p></div>') == LONG * 2
    assert main_text(f'<article><p>{LONG}<div class="share-buttons">Share</div></article><div class="related-posts"><article>Other</article></div>') == LONG


def test_pages_of_short_paragraphs_or_other_languages_have_a_text():
    menu = "<div><a href=a>Home</a> <a href=b>News of the day and more</a></div>"
    short = ["The river rose in the night, and the people went to the hills.", "They took their animals.", "The water fell after two days, and they came home to the town."]
    russian = ["Ночью река поднялась, и жители города ушли в горы вместе со своими животными, как делали и в прежние годы. " * 2, "Вода спала."]
    chinese = ["夜里河水上涨，镇上的人们带着牲畜上山去了。", "两天后水退了。"]
    for paragraphs in (short, russian, chinese):
        assert main_text(menu + "".join(f"<p>{p}</p>" for p in paragraphs)) == "\n\n".join(p.strip() for p in paragraphs)


def test_furniture_within_an_article_is_left_out_by_what_its_class_names():
    page = '<article><p>{0}</p><div class="{1}"><p>Beside it. {0}</p></div><p>{0}</p></article>'
    for name in ("ad-container", "ad-wrapper", "ad_block", "adsbygoogle", "reader-comments", "user-comments", "commentlist", "comment-body",
                 "comments-container", "sidebar-content", "cookie-consent-wrapper", "responses"):
        assert main_text(page.format(LONG, name)) == f"{LONG}\n\n{LONG}", name
    for name in ("has-sidebar", "content-sidebar-wrap", "entry-content", "post-body", "with-header"):
        assert main_text(page.format(LONG, name)) == f"{LONG}\n\nBeside it. {LONG}\n\n{LONG}", name


def test_the_block_rules_decide_within_an_article():
    links = "".join(f'<a href="{i}">Another story of the day, number {i}, and more of it</a> ' for i in range(6))
    page = f"<article><h1>Head</h1><p>{LONG * 2}</p><p>Short.</p><div>{links}</div><div>More of the day</div><div>{links}</div></article>"
    assert main_text(page) == f"Head\n\n{LONG * 2}\n\nShort."
