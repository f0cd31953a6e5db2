"""Small labelled pages that the main-text classifier is trained on.

The pages are made up for this purpose.  ``data-main`` marks the elements whose text is main
text; everything else is menus, notices, adverts, forms, comments and the like.
"""

PAGES = [
    """<html><head><title>Harbour</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a>
    </li></ul></nav><div class="ad">Buy three boats and pay for two until the end of the month.</div><article data-main>
    <h1>Harbour opens again</h1><p>The old harbour opens to small boats again this week, two years after the storm.</p>
    <p>It was time.</p><p>Repairs cost more than planned, because the northern wall had to be rebuilt from the
    ground.</p><p>Done.</p></article><footer>&copy; Harbour News. All rights reserved by the publisher.</footer>
    </body></html>""",
    """<body><header><a href="/">Bird notes</a> All about birds in gardens and parks near you</header><main>
    <article data-main><h1>Swifts are late</h1><p><b>The first swifts came a week later than usual.</b><br><p>Cold winds
    held them back over the sea.<p>Yes.<p>See the <a href="/m">map of all sightings</a> for your town.</article>
    <section class="comments"><h3>Comments</h3><p>I saw two of them over our house on Sunday evening, flying very
    low.</p><p>Lovely!</p><form><p>Write what you think about this article</p><button>Send</button></form></section>
    </main><aside><p>Read next: how to build a box that swifts like</p><a href="/b">Boxes</a></aside></body>""",
    """<body><div id="cookie-notice"><p>We use cookies to make this site work and to count its visitors every day.</p>
    <a href="#">Accept</a></div><div class="top-menu"><a href="/a">Recipes</a> <a href="/b">Shop</a></div>
    <div class="content"><h1 data-main>Bread without kneading</h1><p data-main>Mix flour, water, salt and a little yeast,
    and leave the dough overnight.</p><p data-main>Bake.</p><p data-main>Thirty minutes in a closed pot are enough, then
    ten more without the lid.</p></div><div class="sidebar"><p>Our new book has eighty recipes for people who have no
    time.</p></div><div class="footer"><p>Write to us at the bakery</p></div></body>""",
    """<body><table><tr><td><a href="/1">Home</a></td><td><a href="/2">Letters</a></td></tr></table>
    <p data-main>When my grandfather moved to the island there were four houses and a well, and nobody had a boat with an
    engine.</p><p data-main>He built the fifth house himself, with stones that he carried up from the beach for a whole
    summer.</p><p><a href="/next">Next letter</a> | <a href="/back">Back</a></p><p>Copyright 2004</p></body>""",
    """<body><div><a href="/x">Start</a></div><div><a href="/y">Forum</a></div><div data-main>The committee met on Tuesday
    to talk about the new bridge, and most members want a path for bicycles on both sides of it.</div><div data-main>A
    decision is expected before the summer, once the report on the river bed has been read by all.</div>
    <div><a href="/p">Print this page</a></div><div>Page 1 of 3</div></body>""",
    """<body><article><header><a href="/u">By a staff writer</a></header><div data-main><h2>Night trains return</h2><p>Three
    lines start in autumn.</p><p>Tickets go on sale in June, and a bed costs about as much as a cheap hotel room.</p></div>
    <div class="share"><p>Share this story with your friends and your family</p></div><div class="newsletter"><p>Get our
    letter with the best stories of the week every Friday morning</p></div><div class="related"><h3>More stories</h3>
    <p><a href="/r">Ferries are slow this year</a></p></div></article><footer><p>Contact</p></footer></body>""",
    """<body><nav>Menu</nav><article data-main><p>Short.</p><p>Also short.</p><p><a href="/s">Source of the figures</a></p>
    </article><nav>Menu again with quite a few words in it but no link at all</nav></body>""",
    """<body><form><p>Search all of our pages by word, author or date</p></form><main data-main><h1>Tides</h1><ul><li>High
    water at six</li><li>Low water at noon</li></ul><blockquote>Never turn your back on the sea.</blockquote></main>
    <footer><ul><li>About</li><li>Terms of use and rules of this site</li></ul></footer></body>""",
    """<body class="nav-open"><div class="page header-fixed"><div><a href="/">Start</a> <a href="/all">All
    stories</a></div><h1 data-main>A mill becomes a school</h1><p data-main>For thirty years the old mill stood empty, and
    its roof fell in during a storm.</p><p data-main>Not any more.</p><p data-main>Since Monday forty children learn to
    read where farmers once brought their corn.</p><div><a href="/t">The town that moved uphill because its river would not
    stay down</a></div><div><a href="/g">Eleven gardens you can visit for free this month, and two that you can't</a></div>
    </div><div class="footer">All texts and pictures belong to those who made them.</div></body>""",
    """<body><div><a href="/1">Why the last ferry of the day is always the one that comes late</a></div><div><a
    href="/2">A baker, a boat and a very long night on the lake in the fog</a></div><div data-main>Snow fell on the pass
    before noon, and the road was closed to lorries for the rest of the day.</div><div data-main>Cars with chains could
    still cross.</div><div data-main>The forecast for the weekend is better, with sun and little wind in all valleys.</div>
    <div><a href="/3">What the oldest tree in the park has seen since it was planted</a></div><div>Subscribers read
    more</div></body>""",
    """<body><div class="header"><h1>The Lake Post</h1><p>News from all villages around the lake since 1921</p></div>
    <div><h2 data-main>Bridge closed</h2><p data-main>The wooden bridge is closed until its beams have been
    replaced.</p></div><div id="comments"><div class="comment"><p>I have crossed this bridge every day for twenty years and
    have never seen anybody take care of it.</p></div><div class="comment"><p>So how do we get to the school now? Nobody in
    the council seems to have thought about that at all.</p><p>Typical.</p></div><div class="comment"><p>There is the road
    along the shore, which takes ten minutes more and has a nicer view.</p></div></div></body>""",
    """<body><div class="wrap with-menu"><ul><li><a href="/a">Plants</a></li><li><a href="/b">Tools</a></li><li><a
    href="/c">Soil</a></li></ul><div class="builder-widget"><p data-main>Tomatoes need sun, a warm wall and as little rain
    on their leaves as you can manage.</p></div><div class="builder-widget"><p data-main>Water them in the morning.</p>
    </div><div class="builder-widget"><p data-main>In August cut off the tip, so that the last fruits ripen before the
    nights get cold.</p></div><ul><li><a href="/d">Beans</a></li><li><a href="/e">Peas</a></li></ul></div></body>""",
    """<body><article data-main><h1>Sources</h1><div class="builder-widget"><p>All figures come from these reports, which
    are free to read.</p></div><ul><li><a href="/r1">Report on the state of the northern forests and their owners, first
    part</a></li><li><a href="/r2">Second part</a></li><li><a href="/r3">Maps</a></li></ul><p>Ask us.</p></article><div
    class="ad">Boots for every forest.</div><div><a href="/up">Up</a></div></body>""",
    """<body><div class="nav-page"><p><a href="/">Index</a></p><h1 data-main>How to sharpen a scythe</h1><p data-main>Sit
    down, put the blade on the small anvil and hit its edge lightly, from the heel to the tip.</p><p data-main>Take your
    time.</p><p data-main>Then wet the stone and draw it along both sides in turn.</p><div class="share">Tell your friends
    about this page if you liked it</div></div></body>""",
    """<body><div>Sections</div><div><a href="/w">World</a></div><div><a href="/t">Town</a></div><h1 data-main>Rain at
    last</h1><div data-main>After nine dry weeks it rained for two days, and the wells are half full again.</div>
    <div data-main>Farmers are glad.</div><div data-main>Watering gardens stays forbidden until the end of the month, says
    the water board.</div><div>More from us</div><div><a href="/m1">Why wells run dry</a></div><div><a href="/m2">A river
    without water</a></div><div>Archive</div><div><a href="/2003">2003</a></div><div><a href="/2002">2002</a></div></body>""",
]
