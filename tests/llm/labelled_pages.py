"""Hand-labelled HTML pages, separate from the training set. Main-content blocks start with `+`.

All sites, people and reader comments are fictional.
"""

LABELLED_PAGES = {
    "news": """
        <div class="gdpr-overlay"><p>We and our partners store cookies on your device to measure
        visits. <a href="/privacy">Manage choices</a></p><button>Accept</button></div>
        <header><a href="/">The Harbour Post</a><nav><a href="/l">Local</a> <a href="/s">Sport</a>
        <a href="/o">Opinion</a></nav></header>
        <main><article><header><h1>+Ferry returns after a winter in dock</h1>
        <p>+Crossings resume on Monday, with fares unchanged.</p></header>
        <p>+The island ferry will sail again next week after four months of repairs to its hull and
        engines, the harbour board said on Friday, ending the longest break in thirty years.</p>
        <div class="dfp-ad-300">Advertisement</div>
        <p>+Islanders have relied on a <a href="/launch">chartered launch</a> that takes twelve
        people and no cars. Shops reported empty shelves whenever the wind kept it in port.</p>
        <blockquote>+We have missed her badly.</blockquote>
        <p>+The first crossing leaves at seven.</p></article>
        <section class="more-stories"><h2>Most read</h2><ol><li><a href="/1">Pier lights to be
        replaced</a><li><a href="/2">School wins rowing cup</a></ol></section></main>
        <footer><p>&copy; The Harbour Post. All rights reserved.</p></footer>""",
    "blog": """
        <body class="single has-sidebar"><div id="page"><div id="masthead"><p class="site-title">
        <a href="/">Flour and Water</a></p><p>Notes from a small kitchen</p></div>
        <div class="content-sidebar-wrap"><article class="post-81 post comments-open tag-social">
        <h2 class="entry-title">+A loaf for slow weekends</h2><div class="entry-content">
        <p>+This bread asks for very little work and a great deal of waiting, which suits me well
        in January when the oven is the warmest thing in the house and nobody is in a hurry.</p>
        <h3>+You will need</h3><ul><li>+500 g flour<li>+350 g water<li>+Salt</ul>
        <p>+Mix everything the night before, fold the dough twice in the morning and bake it in a
        covered pot for forty minutes. Let it cool before you cut it, if you possibly can.</p>
        <div class="sharedaddy"><a href="/m">Mail</a> <a href="/p">Print</a></div></div></article>
        <h3 id="comments">Two responses</h3><ol class="commentlist"><li><cite>Robin</cite> says:
        <p>I made this twice last week and it came out well both times, although my oven runs hot
        and I had to take the lid off ten minutes sooner than you suggest. Thank you!</p>
        <li><cite>Sam</cite> says:<p>Does rye work too?</p></ol>
        <div class="widget-area"><h4>About me</h4><p>I bake, write and keep three hens in a village
        that has more sheep than people.</p></div></div></div>""",
    "manual": """
        <div class="related" role="navigation"><ul><li><a href="i">index</a><li><a href="n">next</a>
        </ul></div><div class="document"><div class="body" role="main"><section id="searching">
        <h1>+Searching a list</h1><p>+This chapter compares two ways of finding a value in a list,
        and explains when it is worth sorting the list first in order to use the faster one.</p>
        <section id="linear-search"><h2>+Linear search</h2><p>+Look at every element in turn until
        one matches. This needs no preparation and is hard to beat on lists of a few dozen.</p>
        <pre>+for x in items: if x == wanted: return x</pre></section>
        <section id="binary-search"><h2>+Binary search</h2><p>+Compare the middle element and throw
        away the half that cannot hold the value. See <a href="b">the bisect module</a> for a
        version that handles the edge cases correctly.</p></section></section></div>
        <div class="sphinxsidebar"><h3>Contents</h3><ul><li><a href="#l">Linear search</a>
        <li><a href="#b">Binary search</a></ul></div></div>
        <div class="footer">Last updated in March. Built with a documentation generator.</div>""",
    "paper": """
        <div><a href="/">Journal of Pond Studies</a> | <a href="/issues">Issues</a></div>
        <h1>+Newts prefer the shallow end</h1>
        <section id="abstract"><h2>+Abstract</h2><p>+We counted newts in forty garden ponds over
        three springs and found most of them in water less than thirty centimetres deep.</p>
        </section><section id="related-work"><h2>+Related work</h2><p>+Earlier surveys
        <a href="#1">[1]</a> <a href="#2">[2]</a> used traps set at a single depth, and so could
        not have seen the pattern that we describe in the present study.</p></section>
        <section id="discussion"><h2>+Discussion</h2><p>+Shallow water warms first and holds more
        plants on which to lay eggs. We cannot yet say which of the two matters more to a newt.</p>
        </section><div><a href="/cite">Cite this</a> <a href="/pdf">Download</a></div>
        <div>Published by the Pond Society</div>""",
    "tables": """
        <table><tr><td colspan=2><a href="/"><b>Model Railway Corner</b></a><tr>
        <td><a href="a">Home</a><br><a href="b">Layouts</a><br><a href="c">Guest book</a>
        <td><h2>+Making trees from wire</h2><p>+Twist a dozen strands of thin wire together for the
        trunk, then spread the ends into branches and coat the whole thing in a paste of glue.
        <p>+When it is dry, paint it grey rather than brown. Real bark is almost never brown, as
        you will see if you go outside and look at some.
        <p>+A wood of fifty trees takes me about a week of evenings and costs next to nothing.
        <tr><td colspan=2>You are visitor 10482. <a href="m">Write to the webmaster</a></table>""",
    "generated classes": """
        <div class="x1"><div class="x2"><a href="/">Logbook</a></div><div class="x3">
        <a href="/in">Sign in</a></div><div class="x3"><a href="/up">Get started</a></div></div>
        <div class="k9"><h1 class="q">+What I learnt from walking to work</h1>
        <div class="t">+For a year I left the car at home and walked the three miles to the office,
        in all weathers, mostly to find out whether I would give up by the end of February.</div>
        <div class="t">+I did not.</div>
        <div class="t">+The surprise was how much of the town I had never seen, although I had been
        driving through it twice a day for more than a decade with my eyes on the car ahead.</div>
        </div><div class="z"><div>More from Logbook</div><div><a href="/1">Ten habits of early
        risers</a></div><div><a href="/2">Why I sold my bicycle</a></div></div>
        <div class="y"><a href="/h">Help</a> <a href="/t">Terms</a></div>""",
    "nested comments": """
        <nav><a href="/">Night Sky Notes</a></nav><article><h1>+The comet is fading</h1>
        <p>+If you have not seen it yet, this weekend is your last good chance. Look low in the
        west about an hour after sunset, and take binoculars if you live in a town.</p>
        <figure><img src="c.jpg"><figcaption>+The comet on Tuesday evening.</figcaption></figure>
        <p>+It will be back in four hundred years.</p>
        <article><footer>Posted by Alex</footer><p>We drove up to the moor last night and had a
        wonderful view for twenty minutes before the clouds came in from the sea.</p></article>
        <article><footer>Posted by Kim</footer><p>Cloudy here, as always.</p></article></article>
        <div id="disqus_thread"><p>Please enable scripts to view the rest of the comments that our
        readers have left on this page.</p></div>""",
    "encyclopedia": """
        <div id="top"><a href="#c">Jump to content</a></div><div id="content">
        <h1>+Tide mill</h1><div id="bodyContent"><p>+A tide mill is a <a href="w">water mill</a>
        driven by the rise and fall of the <a href="t">tide</a>. A dam holds back the sea at high
        water, and the wheel turns as the pond drains.</p>
        <div id="toc"><ul><li><a href="#h">1 History</a><li><a href="#s">2 Survivors</a></ul></div>
        <h2>+History</h2><p>+The oldest known examples were built by <a href="m">monks</a> on
        sheltered <a href="e">estuaries</a>, and several hundred were still at work when
        <a href="s">steam power</a> arrived.</p><h2>+Survivors</h2>
        <p>+Only a handful still grind corn, most of them kept going by volunteers as museums.</p>
        <div id="catlinks">Categories: <a href="c">Mills</a> <a href="d">Tidal power</a></div></div>
        </div><div id="panel"><h3>Tools</h3><ul><li><a href="l">What links here</a>
        <li><a href="p">Printable version</a></ul></div>
        <div><ul><li>This page was last edited on 3 May.
        <li><a href="p">Privacy policy</a></ul></div>""",
    "form around the page": """
        <form id="aspnetForm"><div class="hdr"><a href="/">Borough Council</a></div>
        <div class="crumbs"><a href="/">Home</a> &gt; <a href="/w">Waste</a></div>
        <div id="ctl00_body"><h1>+Changes to bin collections</h1>
        <p>+From the first of April, garden waste will be collected every second week instead of
        every week. Collection days for other waste stay as they are now.</p>
        <table><tr><th>+Area<th>+Day<tr><td>+North<td>+Monday<tr><td>+South<td>+Thursday</table>
        <p>+Please put your bin out by seven in the morning and take it in again the same day.</p>
        </div><div class="rating">Was this page helpful? <a href="y">Yes</a>
        <a href="n">No</a></div>
        <div class="ftr">Town Hall, Market Square</div></form>""",
    "review with teasers": """
        <div role="banner"><h1><a href="/">Kit Tested</a></h1></div><div class="layout">
        <div class="story"><h2>+The little stove that could</h2>
        <p>+It weighs less than an apple and boils half a litre of water in three minutes, which
        is all that most walkers will ever ask of a stove on a summer weekend.</p>
        <div class="newsletter-box"><p>Get our reviews in your inbox every Friday, free of charge
        and with no obligation.</p><form><input><button>Join</button></form></div>
        <h3>+Verdict</h3><p>+Buy it, but take a windshield.</p></div>
        <aside><article><h3><a href="/t">Five tents for winter</a></h3><p>We pitched them all on
        the same hill in the same gale, and two were still standing at dawn.</p></article></aside>
        </div><div role="contentinfo">We may earn a commission from links on this page.</div>""",
}

FURTHER_PAGES = {
    "magazine": """
        <div class="c-skip"><a href="#m">Skip to main content</a></div><div class="c-topnav">
        <a href="/">Orchard</a> <a href="/g">Growing</a> <a href="/c">Cooking</a></div>
        <main id="m"><div class="c-hero"><h1>+The return of the quince</h1><p>+A hard, sour and
        forgotten fruit is finding its way back into gardens.</p></div><div class="c-prose">
        <p>+Nobody eats a quince raw twice. Cook it for an afternoon, though, and the flesh turns
        from white to deep red and fills the house with a smell of roses and honey.</p>
        <aside class="c-pull"><a href="/j">Read next: jams that set without sugar</a></aside>
        <h2>+Easy to grow</h2><p>+The trees are small, put up with wet ground and need no partner
        in order to fruit. <a href="/n">Nurseries</a> say that sales have doubled in five years.</p>
        <p>+Plant one in November.</p></div><div class="c-signup newsletter"><h2>Stay in touch</h2>
        <p>Our letter goes out on the first Sunday of every month, with recipes and jobs for the
        garden.</p></div></main><div class="c-legal">Orchard Media, registered in Nowhere</div>""",
    "release notes": """
        <nav class="bar"><a href="/">toolkit</a> <a href="/d">docs</a> <a href="/b">blog</a></nav>
        <div class="container"><div class="row"><div class="col-3"><ul><li><a href="/3">3.0</a>
        <li><a href="/2">2.9</a><li><a href="/1">2.8</a></ul></div><div class="col-9">
        <h1>+Version 3.0</h1><p>+This release drops support for two old platforms and makes the
        parser about twice as fast on large inputs. Most programs will need no changes.</p>
        <h2>+Fixed</h2><ul><li>+Empty files no longer raise an error.<li>+Paths with spaces are
        quoted correctly (<a href="/i">412</a>).<li>+The progress bar ends at 100 percent.</ul>
        <h2>+Upgrading</h2><p>+Run the migration command once in each project before you build.</p>
        <pre>+toolkit migrate --all</pre></div></div></div>
        <footer><a href="/s">Source</a> Made by volunteers</footer>""",
    "diary with line breaks": """
        <center><a href="i.html">index</a> - <a href="p.html">previous</a> - <a href="n.html">next
        </a></center><hr><h3>+Day nine, to the lighthouse</h3>
        <div>+Woke to rain on the tent and lay there for an hour hoping that it would stop.<br><br>
        It did not, so I packed everything wet and followed the cliff path north until the
        lighthouse came out of the mist at about three in the afternoon.</div>
        <div>+The keeper's cottage is a hostel now, and I had the drying room all to myself, which
        felt like the greatest luxury of the whole walk so far.</div><hr>
        <center><a href="g.html">Sign my guest book</a></center>""",
    "press release": """
        <div id="cookie-bar">This site uses cookies. <a href="#">OK</a></div>
        <div id="header"><div id="logo">Acme Pumps</div><ul id="menu"><li><a href="/p">Products</a>
        <li><a href="/c">Contact</a></ul></div><div id="wrapper"><div id="left"><h2>+Acme opens a
        second factory</h2><p>+Acme Pumps today opened a factory that will employ eighty people and
        double the number of irrigation pumps that the company can build in a year.</p>
        <p>+"Demand has outrun us for three summers," the managing director said at the opening.</p>
        <p>+Production starts in June.</p></div><div id="right"><h4>Contact</h4><p>Press office,
        open weekdays from nine to five</p><p><a href="/k">Download the press kit</a></p></div>
        </div><div id="footer">&copy; Acme Pumps</div>""",
    "long thread below a short post": """
        <header class="site"><h1><a href="/">Short Notes</a></h1></header><main><article>
        <h1>+Closed for August</h1><p>+I am taking a month off. See you all in September.</p>
        </article><section class="comments-area"><h2>Three thoughts on this</h2>
        <article class="comment"><p>Enjoy the break, you have certainly earned it after that long
        series on bookbinding, which I have now read twice from beginning to end.</p></article>
        <article class="comment"><p>Will the shop stay open while you are away? I was hoping to
        order some of the marbled paper before my course begins in the autumn.</p></article>
        <div id="respond"><h3>Leave a reply</h3><form><p>Your address will not be published.</p>
        <textarea></textarea></form></div></section></main>""",
    "page builder": """
        <div class="pb-header"><div class="pb-widget"><a href="/">Studio</a> <a href="/w">Work</a>
        </div></div><div class="pb-page"><div class="pb-widget pb-heading"><h1>+How we restore a
        chair</h1></div><div class="pb-widget pb-text"><p>+Every chair that comes in is first taken
        apart completely, because old glue hides more damage than it has ever prevented.</p>
        <p>+We number each piece with chalk and photograph the joints before cleaning them.</p>
        </div>
        <div class="pb-widget pb-text"><p>+New wood is let in only where the old has no strength
        left, and we use the same species, cut the same way, so that both move together.</p></div>
        <div class="pb-widget pb-button"><a href="/q">Ask for a quote</a></div></div>
        <div class="pb-footer"><div class="pb-widget">Open Tuesday to Saturday</div></div>""",
}
