"""English words, roughly the most common first, for telling words from random letters."""

WORDS = """
this with from that your have today more will just here what about time like when great some able first good they come
back ings happy their night year thing best work last after over life land week there world other look been team only
know people live very these make show thanks view into most made ready book morning news well than next down home free
thank side line years right ship days birthday still coming take music them read house beautiful check school where
much watch going ever ways need being little want less tomorrow ness state would looking family help self think ends
many before national were season amazing head another join cause light high really find through port support never
even place also which black play video weekend friday always please full open ours again getting every could while
away date miss room real should long better found post part says star field start water friends ones white party inst
everyone during then visit against looks call friend hard test playing around because meet member sure event times
making summer picture design hope available special sale stop history working done sunday face students business keep
health things soon blue saturday those final learn fire group body care give under change nice power action left talk
tweet style awesome since series dies congratulations official class perfect welcome wait congrats young excited media
does green future form favorite search month yesterday community heart until said travel phone together fast games
between doing band project cast board having share follow name came site twitter finally super using list shot
something street tickets movie taking used online local seen such must feel latest sports case meeting service stand
makes ping early comes three monday someone turn photography mark pretty watching center public press gets space
american children country books lovely stage office table university store front order without remember market
training cover same both enjoy thursday info america march conference hour weather festival second near ought david
review former stay took data sign point anyone building awards works late money true tell reading giving forward
social half details fall walk didn learning research hours strong fully behind everything wish experience each report
spring system already bring international went match small fashion area thought worth coffee artist ground hand bridge
link race player april update moment science ties across doesn page million formation michael ints vision opening
winner round along trip starting person needs rest winter collection session trying student members break wall mind
winning talking wonderful nothing blog chance course mail island drive ended main lost nature station takes company
goes believe energy word once close shows almost listen save tree forget waiting director single united celebrate
ending deal canada huge track release words classic performance record wins four dance called might past different
program security enough dead human piece breaking views fish started running death global outside move lead digital
paper education taken based staff including living price important pool load challenge serve number though fair
development standing model brown image force daily holiday present stars brand weeks launch marketing annual court
inside child centre level fantastic later facebook whole actually lots lands plan fresh chris writing become safe
short ability quality players success catch kind feeling mother yourself apple minutes edition finished painting
technology plus services known starts wants months magazine original study five possible guess color onto pick clear
dark wanted cancer government studio brother ahead signed august tips easy wide turns named double issue information
lies stock seeing code wild father forever train size leader talks lets myself note lives hold leave ships complete
vintage offer version natural build thinking goals george network hello wearing management alist goal stream others
rights central roll favourite else step practice major website control couple create celebrating deep voice drop grade
points traffic japan honor texas safety released role cross lines pack missing sunset played australia mean mobile
return google french silver english limited following october gave stuff smile means master union biggest pass schools
arrived inspired library contact told battle legend article guide print sharing crazy anything moving click craft
england fact gone enjoying justice sound drawing idea thoughts council died send interesting trade source large title
pictures showing least current listening general scott poor events wrong culture sorry sent november announce martin
middle peter january racing september quick speaking chicken loving panel california parents killed jobs competition
maybe exclusive journey screen society sales summit stunning turned clean soft magic healthy below funny results
currently download flight fine attack range enter chocolate access matter gallery workshop leading sleep impact
channel europe hospital december rare weight haven built helping trust type golden questions cloud thomas teams reason
youtube manager credit treat message gives robert camera wonder sold suit walking continue chain champion host missed
finish products register recent female supporting third cats shooting asked legal square draw opportunity character
russia quote rich flowers growth pair held active probably needed choice flower foundation heard spirit couldn
williams modern process created issues famous tournament announced brilliant cheese smart personal floor simple tail
quite secret production added greatest within rely text driving speed forest machine common received plans artwork
instead motivation inspiration upcoming political heavy speak risk presents states brought officially extra sometimes
excellent straight graphic election february among shopping chair chinese innovation century reach happening orange
earlier exciting given continues product knows published discuss iphone tries aren truth winners military problem loss
donald region above focus busy apply author jackson kill popular eating location adventure lock question driver jordan
selling signing happened dreams graph heading blessed progress writer growing spent score beyond private zone total
planning towards places preview creative ideas seems saying display email germany deals richard yellow recently
designed minute ticket happen copy freedom file specially toronto answer caught touch feature records himself spotted
finals forum truly dest closed tried horse grow native bound partner calls solution contest base construction
presented block presentation calling understand value mexico flying families recipe interested dont begins features
grab sets position signs policy alert spend animal successful problems offers visiting friendly trees account disney
trailer alone absolutely william entire german hits cost alive according literally hahaha likes christian difference
prince served shall featured sense comedy content posted internet colour serious movies professional bringing falls
term language cannot turkey logical workers receive opens easter nearly protect massive awareness definitely imagine
systems provide discover maker fitness positive helped andrew hanging bright section hosting flag letter often russian
treatment keeping powerful especially window generation seriously artists guard speech updates changed reports lower
looked speaker respect okay sitting architecture trail japanese financial attention changes decided write begin images
joined passed largest testing improve advice shares turning daniel stick happens brian newest warning animals custom
core reality owner returns junior horror crash path southern property wasn grey holding chart discussion upon rate
cycle choose dave raise faith facts projects interest happiness venue surprise potential customer broken dying joining
sell sources plays memory brings solutions teaching grace helps explore parts putting everyday forms performing planet
musical heads italian prime paint fabulous fruit android draft solar movement leaving tells courtesy increase written
proof wildlife moments rather corner likely economic route setting fantasy sketch rules engineering figure uses spread
structure apparently analysis tennis highly opened wishing highest involved higher despite leads presenting dual
longer portrait lose companies entry plane shared holidays ultimate division forces sunshine colors eric response
target statement direction steps worked scenes folks wisdom areas effect windows capital totally cities grant slow
violence edge arena became benefits marks purchase prof countries honored purple environment heroes telling knowledge
hearts schedule creating customers mount cell heaven doctor platform boxing wise several reminder partners expected
sugar decision association leaves visited further runs funding filled tiny hang covered traditional flow weird
delivery changing committee strategy budget express economy icon demand result houston auto located josh joins reasons
conversation sounds unit inspiring matters crisis expect rescue worst shipping serving historic landscape designer
billion grateful wake department logo voting seven comment audio strike tools watched fake murder beginning notes
wrote lighting standard quotes ancient primary flash address relationship feed exactly stress arrested software zero
theme pleasure engine institute insurance pitch wouldn scale related startup packed weekly count gotten berlin
conditions switch emergency tuned discussing everybody whether gender asking killing bottom volunteers perform include
delighted executive charge agree prices strength spending normal meets updated completed opportunities pure organic
avoid completely trial background marvel tool finding evil residents spanish chapter stopped direct hosted picked
defense math peak raised either wishes foreign learned illustration monster waste factory morgan novel videos pressure
trending universe pleased thinks autumn anthony contract numbers partnership launched theater usual names period
scored solid walker simply headed random thru jacket entertainment highlights rule models border bears orders pieces
includes gain activity items becoming worldwide severe thankful injury menu example diamond protection approach
average effort introducing diversity boost appreciate agency actions underway fill streaming protest challenges
cooking expert rainbow commercial throw levels michigan adorable midnight brazil regular eastern flat acting cycling
complex sessions species keeps confirmed rolling ridge concept keys communities everywhere federal stores closer
outstanding supply charlie legends benefit multi fits amount status remain jump painted drops evidence profile stands
legacy shape listed multiple candidate conf frame forgot seed mode fields followed themselves broke anderson temporary
activities crystal extremely trading formed seconds cheers characters agent passing recovery resort stuck reads reduce
comments claim accident kinda killer exchange lecture reveals prison journal governor quarter impressive joint
collaboration shell explains smoke simon physical graduate finds notice semi addition clock throughout allow resources
selection fancy consider whatever wheel promise designs sexual convention cultural loaded mention riding becomes
dedicated groups mixed dropped ambassador assistant fail bigger remains critical survey coverage acts importance
damage storage balance crying push effective corporate greek intelligence efforts claims pull audience teach reached
moves selected raising stones cases equipment essential offering creation shift duck reserve overall classes eagles
vice announcement whose recording angle styles butter inner iconic goodbye twice saving sleeping sending discovered
sphere moved carry matthew nobody prepare exercise apps advance launches carolina hidden user poll greater scores
deserve gray package newly assembly options producer upper shadow bruce casting independent thousands wrap eggs
closing bacon volunteer circle material degree grown calendar viewing victims transfer saved theory situation islands
flood showed provides revealed lying reaction visual aware sponsored hoping cleaning threat romance mirror viewed
reviews dates leaf sites appearance application handle paradise providing receiving microsoft breaks cutting delivered
nuclear engagement holds strange itself falling stats sheet registration explain interior laws writers attacks cherry
effects powered condition applications programs dangerous counter transport preparing awarded printing roman anymore
employees demo drivers necklace purpose resistance releases various deliver supporters snap difficult attempt included
vals users checking pattern edward advanced client dollar produced canvas actual ensure countdown absolute injured
hunting secure fourth eagle relief stakes industrial understanding seem plenty produce worry realize filter types
carbon childhood quiet posting representing backs alexander celebrates escape peek sponsor sides tracks technical
exploring sees reported hopefully dirty facing spider colours costs passes operation detail editor triple speakers
prepared abuse basic older prints develop owners ports kept surface covers bits jonathan clearly commitment cousin
quickly virtual houses wire bunch kicking apart comfort request tables magical posts environmental transformation
opinion thin trouble files currency motion holder battery thrilled certain allowed empty puts spotlight wealth
committed profit eight finishing runner charged losing donation clinic managed academic adventures greg citizens asks
independence hitting boards distance prevent printed scope illegal robin forgotten branch communication degrees
promote button ordinary edit captured writes wheels discovery korean perfectly supported historical income reveal
organization lack pages roots stupid boot function worker operations ctor invite links clients somewhere factor trans
jeremy developing listing russell initiative sharp advertising ugly materials device facility planned excellence trick
achieve mess walks investigation easily forced papers proper exhibit worse honour suicide alternative criminal
highlight shut volume agreement landing usually laughing phase somebody mask ranked failed cookies conservation humans
extreme ordered supports dropping correct paying meaning boxes hilarious wondering reception locked script rocket
directed variety server spectacular represent heights repair population struggle decide sort slightly deadline barry
silence option however mining shoulder defeat liberty silent visits millions regarding innovative required shown
frozen toward confidence rough individual engineer minor robinson pulled potato item owned except similar arthur picks
arch launching advantage sole lang inspire seeking whilst possibly races matches bars catching candidates alpha
visible began fascinating alongside comfortable terms walked shield doubt crossing meant medium adding cheap brands
feedback unknown tropical sandwich fallen select loads answers stolen donated nasty nominated tests hosts nest topic
patch abilities smiles agenda failure significant figures appears universal madness sculpture developed monthly maps
delta bench fifth socks welcoming tradition ideal witness insight snake installed thread easier capture elected mostly
faster seek fired presence arrive photograph values accurate principal anywhere negative reform treats hundreds worthy
cells identity drawn finger evolution none bold murphy solve banana defeated superb anyway responsible caused
recommend surprised thunder brief necessary charges reply broadcast capacity smooth staying perspective opener
classroom kennedy spaces mitchell claimed resident percent standards scheme parties infrastructure relax practices
provided angry suspect devices disaster arrival false label poverty wireless blocked lifetime split supposed tight
basically seeds entrance victim salmon corruption hasn honestly increased accepted glorious destination letters brace
celebrated banner signature alice gathering scoring influence smiling appreciation reporting enterprise spin hashtag
recipes stronger issued previous actors promotion appreciated excuse knowing muscle shades electronic combat turkish
strikes oldest certified clip returning watson perhaps mouse welcomes taught noise appear driven strip focused arrest
noticed terror cambridge accept thousand suite installation clash beloved fusion cookie exit hide supplies messages
adults recorded fixed offered hammer rows archives approved batch recognition shouldn although powers category
participate accused amsterdam improved interactive index peaceful covering courses monkey replace bloody afraid
considered graphics prevention administration beta albert letting incredibly watches chrome festive trains sample
temperature picking performances slowly breath equality locations coconut honest crypto maintenance extended appeal
polish concrete exist expensive meanwhile trap racist remote impressed fingers promoting string productive directly
eval remove affected invest counting root placed throwing secrets filling terrible obsessed scientific resource guilty
trainer manage treated causes titles useful loose argentina kills trash bodies circuit fastest marshall introduce
citizen impossible networking stops courage packing sized tender subscribe copies typical inspirational curious tomato
remind scared landed wrapped feeding grid reader latin tied olive decisions arrives serves plot carrying treasure
recognized successfully titled strategies adds pairs destroyed allows limit accounts loading resolution meetings grave
liberal performed networks harbour praise sticks familiar receives indeed compete technologies chosen communications
valuable dynamic stretch obviously anybody holders beating witch inter relations incident meter prove immediately
blocks ourselves themed shaped weak casual length chapel expansion suffering quarters continued talked combo hybrid
liquid collective survival creator transit editing chilling bailey steal parent hunger collect dedication repeat
abstract monitor agents dragons flooding dash blow reference accessories advisory strawberry participants colin
strategic honors sizes registered intense insane increasing rabbit extension method assist removed elephant subject
wheat awkward cons releasing collecting readers license basket animation depth vincent creates upgrade authentic
improving pollution personality checked facilities ongoing units hook conflict educational stroke loop younger
experienced consumer submit combined tracking survive equal privacy introduced pipe behavior laptop returned
distribution decades realized stable bucket whenever majority darkness authority specific goodness weapon compared
archive task lawyer favorites rating relevant runners prior tested measure funded assessment column addressing casts
payment unless skill funeral relationships proposed defender searching beautifully specialist instant savings credits
additional dollars logic spencer entered organized competitive blame decent plain charts blessing longest farewell
stopping pounds lazy considering authors appropriate honoring formula causing blend signal nationals harmony height
improvement practical bubble inches sends reduced defensive programming replacement grades branding chaos lifting
struck beaten chances trained handed certainly arriving headline managing recognize turtle corp properties elements
developer offices delay faced survivor confused passionate identify describe cares bash divine solidarity scheduled
trials policies publishing sponsors thick continuing unlimited choices reporter fold monitoring flip attached phillips
spark linked netherlands accidentally opposition velvet literature philip uniform header packs engage chose setup
jealous tunnel temp recommended anxiety machines contribution elegant concerns whoever quit permanent illness arrow
adopt associated install hack proudly retreat prospect danger reward abandoned spell delays superman dramatic innocent
rounds moral stack scan commander holes bias responsibility racism corporation internal follows dialogue discussed
badge mistake combination admission junction alarm caption efficient command closes classical expression reaching
affect hiding micro transition remaining defend dancer definition excitement surely hughes conservative intel drives
colorful deeply prefer cooked diverse baking behalf travels jumping retired naked penalty timeline rank safely
promised participating privilege miracle adoption pushing praying appeared membership violent greetings temperatures
swedish tags classy badass scandal patterns conduct preparation packaging aboard residence comp nephew industries
protecting willing stuart crossed somehow processing delivers challenging remembered fees fitting colored associate
stuffed cooperation certificate bundle beijing commit confirms introduction terminal flavor zombie spreading
efficiency circus matching sausage desire hint format proceeds silly reflection migration hundred exposure ferguson
worried topics rescued horizon qualified destroy forth iceland measures articles directors honoured mentioned portable
hardware austria limits shortly ninja vanilla collected rolled specials restoration individuals prod careful banned
believes concerned singles artificial draws stall promises masterpiece inclusion blowing encourage error lowest
composer gains ribbon dist embrace fatal automatic confirm benjamin alleged struggling proposal translation favor
approaching pinned particularly charming exposed genuine positions shiny methods progressive philosophy polar
operating reduction flags ares mississippi minimum generations acrylic counts protected manual pleasant harder basis
occasion lists travis transform unexpected stages represented nicely ignore youngest routine editorial automation
laying mentions counties ranking respond achieved marked confident attacked lonely origin ceiling otherwise crucial
relay remarkable layer household consecutive artistic crafted smaller paired protests priority thus allowing
enforcement dumb bullet targets risks kicked tablet musicians freezing justinbieber guidance charging boring amongst
expecting admin expectations adopted doubles venture surrounding remembers sacrifice properly legit cope recycling
larger generous sorts entering planes integration topped depot welcomed seeks rankings gather newton detailed unusual
gratitude floating broad taiwan plug disorder applied julian coding mysterious exact blocking ridiculous protesters
alike assists fence endless screens helpful addresses revenge backed shrimp authorities computing factors panels
sentence shanghai sheets threw cupcakes infinite mock collections threats texts pending stamp agreed pumped integrated
productivity wanting guards bells reverse mistakes wicked contains originally managers accepting tutorial requirements
unfortunately aching nightmare emails opposite whom sake puzzle blanket functional existing screaming infinity
cosmetics pulling saves sixth java combine concern controller introduces steady hacking panda maintain carried tagged
shadows formal spoken supporter naturally twenty keyboard render waking washing neighbors asset warehouse massage
hurts kitten competing marble delight finishes experiment conducted caring symbol context charger checkout secondary
constant davies suspended framed explaining dealing expand established illustrated dancers maximum encounter assets
representative tricks sebastian touched guided framework replaced anchor superior locks sorted intro scream pixel
meters developers closure scratch cancelled raises unbelievable goodies stays squash nearby suggests grows suggest
sealed previously python reflect believed clever governance samples fails inclusive shocking requires drawings console
fountain profits exceptional slice summary solved organizations omega designing choosing closely handy survived
milestone futures courts beside representation collector languages participation spectrum publication streams bullying
approval platforms succeed suffer dated exclusively damaged charter falcon ease patience lone producing literary
surrounded belong weren disabled awful timing tongue balloon turbo vitamin aside describes removal badly compact
urgent fork recipient modeling radical reliable horrible sensitive checks portion raffle principles garbage entries
admit objects compare hist explosion disappointed increases staring visions stayed discussions stamps existence
reducing terrific performs treating declared trauma bugs comprehensive fault filed informed stevens visitor producers
personally separate agencies entertaining borders palette entirely planting anytime nervous territory edited
description kindly obvious channels coordinator upload apparel accessible greatly initial spinning echo enhance
explores differences restore collab consumers outcomes haters slave exploration bluetooth linux intelligent intern
handling tragedy warns touching continental safari particular invented lighter wherever documents nowhere contribute
object happier heavily panic avocado nomination controlled commentary pipeline legally granted refreshing statistics
productions structures ratings allegedly trim comparison freeze outer acceptable battles serial intl explained imaging
lawyers buried restored demands stealing loses regulation vibrant viewers libraries destruction cheering vertical
packers skip slight packages mentally bounce creature bare laughs dynamics vulnerable constantly desktop lawsuit
inviting leaked probe overcome determined regret guides lease belongs eventually neither broadcasting provider backup
mature peer represents require chains immediate export reaches contributions mechanical impression ranks blossom pablo
builder neighbor engines gained phantom extend centers answered slot flexible printer kurt regions beware span habits
versus sink codes delayed bruno proven persons styling cycles tractor exists triangle controversial delegates spam
peoples delegation gathered rotary behaviour compliance described database mortal loyalty patent simmons marking
headlines breathtaking propaganda throws guaranteed certification capable massachusetts suffered trace bracket
involving overview examples integrity belief accounting breaker tragic pineapple touches ensemble contents fitted
awaiting beauties kinds cleared volunteering consumption element container define flowing routes popped backing monaco
utility gateway haunted completing penguin breathing fairly approaches companion surprising targeted digging closest
portal remarks armstrong amendment external anonymous locals finder exec mutual viewer react http impacts desperate
settle bargain resume thrown marching decline implementation firing conversion document grants predictions valid blank
inspection recall docs dict processes wikipedia hazard contain submitted corrupt institutions landmark stat identified
reland tension wrapping deeper mapping priorities swap rewards conspiracy annoying props hardest gaining balanced
defined shipped mainly claiming enters outreach captures triumph quantum sensor forgive elect burke listened minus
correctly tissue prospects shapes leap collision incoming carrot forming skinny folding danish frames clearing leak
domain safer strongly faithful snapped focusing icons preserve suspected solving mixing representatives trapped
cluster locally immune attempts singers spelling segment tick cleaner precision figured awaits unreal exotic enable
displays caution leaks unicorn manufacturer porters minecraft consequences sigma strings investigate barrier stray
diagnosis momentum vegetable warfare controls slavery expanding failing explorer copyright organizing denied shocked
ecosystem carefully curve instrument newman targeting torch reflects permission enemies basics collaborative branches
misses advances normally bump consulting ratio commute layers stepping earnings completion decorated visibility
alternate leopard acquired narrative oracle norwegian operator fifty richardson messy junk torture char scenery
decoration lavender invites pulls shutdown suggestions enhanced grammar freshly invisible transmission increasingly
violet proves achieving float approximately pushed realistic trigger jenkins strongest gregor aesthetic sponsoring
significantly buttons versions opinions widely requested relation minority frankie disgusting detection argument
shelves roberto kendall font prop lightweight origins import aggressive prediction salary pairing defeats strengthen
improvements ruled emoji admits paths peters painful static notebook prepares intimate threatened promoted threatening
waterfall warned tactics refuse distributed javascript interests moderate consistent directions recovered builds
accomplished cardinal proved strictly passage funky settlement stressed treasures texture potentially distinguished
recommendations zombies collapse motivated findings beetle subtle trusted experimental acquisition initiatives outcome
expertise valencia contracts adaptation santiago submission explanation allison ownership deleted guidelines arity
sleeps singly crunch complicated macro hans congratulate crashed experiencing narrow commons regulations estimated
batteries berkeley prototype reviewed raymond avail hollow unlike catering preorder arabic rapidly flows stability
demonstration placement halfway laughed amounts bamboo breakout module concepts determine unlocked lifted recover
conducting sophia uploaded raven intervention attraction liking intended attacking components optical yield
transparency recycled ambassadors secured beneath therefore extensive orientation replay constructed ported generate
structural predict jumped detention losses surprises flavors critics input originals tenant bizarre decorating
eligible diagnosed destinations bail pipes attract neutral crashes qualify enjoys flavour protective continuous paste
follower instructions alpine violin performer poison numerous requests acceptance demanding geography teaches coloured
providers nominate nominations someday token dump signals siblings specifically gently refused catches kittens
regardless calendars ruined seemed telephone inspires zones output regularly relative decides occupied randomly
affects array understood layout rarely happily fixture recreation subscribers assignment highlighting associates
hardly surprisingly inequality convinced stereo criticism attempted determination creations labels guarantee fixing
responds struggles transformed prisoners cleaned fearless suitable meaningful inflation rejected composition
effectively relate furious owns resistant availability influential seventh learns cereal neighbours besides
promotional sketches audit fundamental sponsorship evaluation robertson bubbles interaction receiver laboratory
ethical groove worries builders coloring instantly nokia greeting sentenced globally cheaper admire matched unable
eleven valued hatch forall strand essence transformers themes departure agrees convenience turtles somewhat feather
dozens sparkling mounted makeover possibilities doesnt taker modified applying implement discovering disk styled
subscription creators carries pissed beings bookstore functions traditions portuguese polling calories verdict
mainstream improves responding resting proving measuring accommodation intellectual matrix planner execution rotation
warnings satisfied physically approves versatile pretend tracker hooked apathy popping privileged marker equally cheat
conditioning attempting parallel aspects pathetic jorge html twisted wraps operational magnet snapshot suspects approx
crushed sock wasted answering sparkle royalty installing wholesale settled supportive newborn differently equipped
induction trunk relatively unions poly bearing astronaut stepped filters expanded cabbage accuracy glowing puppet
spaghetti affecting reporters minimal waited contrast removing brighter azure possibility trades placing guinea queue
publicly reasonable timothy concentration upgraded grapes template spec anticipated surviving simulation occupation
angles settings shaping busted actively replacing unlock affiliate compensation ambitious thumb orchid deny entitled
smallest burden divided boundaries predicted escaped advertisement rand qualifier pools darker licensed interface
excel appearing manufacturers delicate transplant preferred criminals circumstances protesting suggested breakthrough
insert replies phrase institution frequency stefan sequence divide retire vary trainers sought intent sticky assoc
unlikely jumps nicolas suppose accent wired recipients amazed distant partial learnt extract displayed sooner blink
convenient nearest smarter atomic relaxed strips recovering responses transparent dots automated publish isolated
masks browse mixes approve unseen shields broccoli dominic situations heavenly bananas respected fewer drafted
nonsense usage promotions decorations humour prominent handing sorting hash delete intersection implications pointing
popularity slots absence melting braces timely transforming generally shells operators devastating decorative ditch
complain assume demos operate substance completes memo seventeen unemployment dense warn critic informative recycle
naming descent contributed generator ensuring instruction circles crimson compass pause inventory inform generated
tasks jailed drain percentage editors equivalent interim capabilities statements sampling capturing invasive boycott
denies roland sourcing hacked environments judicial corners tuning ordering hygiene thoughtful principle duties
convertible destroying axis finnish stated disruption warmth bulletin confirmation embarrassing eliminate lively
opponents movements recognizing exercises aspect twelve dictionary reflecting reserves establish declaration
recordings cheating timer hansen circular acute bison yourselves slash thoroughly browser iter anyways flagship
cucumber reserved communicate counsel linear conquer recognise jasper steering frequent occurred declare suspicious
spiral restrictions needle fortunate turquoise interns fixtures staged shortage composed synthetic supplement
satisfaction mandatory herbert protocol blockbuster produces metric intensity hacks positivity treaty connect
categories organize locking compound genuinely deployed impress complaints rebuild catalog cherish sections skeleton
defenders convert pressed sync refuses exports awaited hahahah luckily typing scripts mathematics gymnastics
recommendation enormous navigation useless deficit atime procedure promotes woohoo deployment prompt maurice jewels
steals kappa commits aimed observation password detained previews containing rushing reservation variant encouraged
expressions overhead conn diff revision commonly shorter convince vendors insightful sensors lesser tolerance traveled
complaint sadness digest admitted ignored executed negotiations andreas compilation containers porcelain publisher
scenario reviewing pearson favour crosses adjustable dimension locate confusion bases depends maroon defining
inspector mechanics reduces collectors injustice licence cheddar threatens comparing proposals excerpt hints capsule
ashamed interpretation cruelty crude onwards arrests extends manner pointed accompanied automatically surfaces
translated apology await expressed resolve crushing curly converted daylight complaining thirty addressed simulator
publicity sophisticated conventional correction underneath cornell formerly unified graphical pressing darwin
conclusion flakes edges surrender examination measurement recognised discounted preliminary indigo pitches anthology
splendid sticking intensive sided blows topping warsaw preservation experiments flavours cookbook carriage poorly
procedures bumps responded bother bounty switching influenced errors endorsement enterprises flake ladygaga eighth
vacancy upgrades widespread vendor simplicity wider supplements observed partially backwards component compatible
binding sneaky employer pretending untitled heartbreaking clarity minded excessive rendering boundary utterly
advancing margin waits breach studied weights qualifiers alter conway donkey largely impacted prisoner dominate
injection educated weakness decker hopeful partly sometime sliding disturbing polished hackers suites vector
responsive cancel eager sunflower void submissions forcing cobra acquire importantly strict synthesis speedy composite
understands transfers loops default transactions editions paints shuffle squeeze onboard vladimir pickled sesame
harmful geometry interact exhausted fills preventing contributing escaping aiming concerning hangs feeds expenses
regard exhaust occur norris directing mirrors adapter machinery aspiring signatures sectional estimate protects
guessing roughly camel consent beginners committing disappointing permit estimates apologies maintaining violations
tium blurry relatives listings shifting desperately gorilla nano separation speeds purposes spatial notable embedded
photographic classified enthusiastic profiles accidents observer avoiding scattered cylinder earliest subjects patches
demonstrating handles alerts hyper interactions separated rebellion sectors biased gamma handcrafted striped unfair
quietly prog expands demonstrate deepest activated highlighted servers adequate durable borrow attractions documented
conductor tricky fruity refer octopus alphabet accepts cleanup unfortunate badger brennan hacker vietnamese projection
reboot primer suffers murders geometric empathy administrative density frequently reject modular arranged norm
uncomfortable virtually notorious excess bumped noted unofficial spends opposed notification deciding flexibility
zebra warrant verified honours additions mechanism chopped defeating administrator evolved wealthy assembled
geographic boogie rusty applause volumes involves translate adapt staple diagram meta decay offline ignorance detect
logs slope ninth staircase robust cohort contacts updating revised curves perf xxxx giraffe processor clone grabbed
implementing switched projected apologize usable scales needing glamorous heartfelt elsewhere portions violation
closures smiley telugu recommends magnitude schemes visionary downloaded referred combines surround ultimately
operated melted dominated praises tournaments technological regards realm todo optimistic sentinel standout
disappeared messing counted setter measured rejects preserved detailing notifications passive typically technically
expose caps temporarily advised existed disagree harness footprint assess observe customized regrets messaging plugged
specialized depressed dependent realizing refresh algorithm linking hungarian identification sourced quarterly
rewarding readings walkers fuse midday freed evolve accessibility enables sane scrub ambient consists overwhelmed
difficulties strengthening unstoppable binary advantages tense balancing respects combining tokens parrot width
contender outrage fragile messed discord resign forgiveness identifying enabling majors invention oppose accelerate
hence declares decorate rendered objective markers enabled depending evolving remained neighbour handful dangers
shallow procurement announcements suggestion fatigue satisfying dumped significance sibling arrangements populations
consistently vocabulary velocity spruce voluntary processed arrangement pushes eternity slaves contained encourages
headache abused fascist playful generating disappointment exhibiting afterwards cosmetic apache uncertainty shifts
apparent elevated ignoring robotic screams warranty references hurting leverage atom haunting distracted worrying
scanning specs selections unnecessary induced supplied designated joyful nished converse kinder scroll mourning
elimination starred scanner redesign boxed judgment suppliers energetic accurately licensing replied describing heroic
wiki folds literal intermediate curl endorsed consideration implemented overload typography spelled beginner
deeplearning manuscript respectful journals metrics navigate periods ancestors restoring leaning inbound stretching
retain congestion freely logging weighing precise construct obstacles feeder legitimate dramatically ironic canary
extensions stabbed offerings expects framing yearly greeted innovate contributor devoted pickle resulting mechanic
centered oriented tiers plumbing capped beneficial owning graphs conditional confusing positively pathways considers
arguments resilient decrease stime rejoice immortal nickname stacks merger congratulation securing arrows progression
indicator logically tearing demonstrates complexity holdings criteria yields trailers formally node logos transaction
sermon sincere questioning picturesque accidental goodwill assassination applies feminine extent psychic influences
edits doubled reconstruction threads encouragement guarding depicting angular stacked crashing pickles inevitable
courageous trademark explored exception packet collapsed fleece alternatives distinct commence hooks cited consensus
dimensions joanne postponed compares frustrated compliment optimization behavioral tagging handbook forbidden
disappear vicious clashes altered acknowledge disrupt publishers optimism folded unacceptable optimal graceful
difficulty judgement dimensional thead accelerator blazing directory certificates unwanted imports definitive horrific
delights spells substitute predictable stampede catalyst arduino encounters dracula elem optional penalties stalls
failures disappoint forgetting greets fixes symbols functioning distinctive marvelous cease provoking kangaroo walters
accomplish troubled fictional wasting remedies permanently identical practically assured cinematic mathematical
coordination compression extending ridiculously hating plots sincerely collectible consistency ranges informal denial
folder examine integrate visually madagascar traits viable masked withdrawal assigned totals horizontal flush remedy
resurrection respective necessarily sentences agreements imposed canceled fuzzy flipping wished capability clocks
darkest appealing listens seemingly suited ranging sentiment textbook predicts advise numbered enhancing teenagers
characteristics algorithms porting spite threaten refined infected silhouette clause occasions nowadays brightest
assemble wisely meth miserable latter tempted retention reset detached immunity showcases streamed reckless dispatch
arrange easiest involve diagnostic searches neural monetary unsure isolation libs leftover variable undergoing
variation controlling grabbing resulted revive derived displaying downloads arise disclosure merlin verbal unfinished
unhappy bypass reuse midway clicking obtain glance occurs pardon employed revisit engineered coyote shenanigans
stripped marshal compromise classification repeatedly insanity lateral adapted maintained insult indicate mailing
scorers refusing inappropriate consult facilitate elevate activate recorder activation motivate screenshots intention
fraction resolutions ledger shattered handled connection effectiveness abusive virtue distress rewind intact lightly
reopen sweeps outline listeners selfish recognizes surroundings quantity ignorant bins deploy murderer squares rounded
disasters generic briefly anticipation detected checklist reflective integral staging tracked comparable hazardous
proposes requirement structured rewarded buckets substantial evaluate recession diameter restricted relentless
utilities condemn collide courier reliability troubles insists delegate speeding alignment canned hebrew imminent
outgoing nvidia publications harden poised envelope depend relating acquires observations cheetah query fulfill digit
tenth accuses meantime connected trusts latex cert checkpoint digitally dedicate whisper risky overlooked destroys
openings praised participant detector theta forecasts quoted stash saddened reliance soothing manufacture initiated
emission thrift replaces sensitivity anxious disguise nerves projector concluded blames insanely emojis printers
dragged tracing repeated installations solely ravel moderated chunky bothered guessed sorrow maturity adjust hostile
despair deemed treason competent reilly sliced initially flipped examines username daring distinction justify
belonging terrified packer armored backgrounds embarrassed defines borrowed disposal uncovered prosperous webcast
stored enchanted serene tailored dynamo shameful mixture shuts commented sizing distributor observing misery exposing
affection biggie sufficient slices damned whoops watchers entity authorized propose expense boosting leftovers loader
attracted goddamn paragraph visualization workflow accord traps analyze alligator simultaneously systematic equation
mechanisms folklore relieve pascal desired attachment socket adaptive maximize prose selective fennel decisive sleeper
confidential conflicts cleanse merely reflected fooled forks extraction respectively vulnerability imported abandon
resolved allergic endorse overly behave damages offset daredevil runaway depths sacrifices nesting nightly cheerful
scrolling aggression declined consume exploded searched buggy swallow schedules cache orphan clicked removes
variations persistent thistle gracious colon columns cascade eliminated typo rethink transported clears handler
interference attorneys scaling liability heartbeat firmly tabs spawn investigated slower mistaken wildfires drafts
quicker blah facade correlation depressing sensing roaming weekday boosts regeneration blaming aligned theirs francois
browsing helper obtained statistical impacting seamless fairness stretched friedman corpse indicates establishing
assuming successes satisfy primarily inquiries generative benefiting demonstrated nicer incorporated fifteen geoffrey
intentional glitch capitals emphasis destructive linger terminator jeopardy cubic intricate continuously unused
printable servants consumed unreleased packaged manages transferred ensures discovers eiffel exchanges resigns
narrowly obstacle angers absurd recreate purity dilemma suggesting referring extras upright revamp homepage bundles
admiring slowing toolkit annoyed devastated tailor disgrace pointer compliant measurements tortured warmup escapes
werner fulfilled chooses spinner filtered opensource khanna complications lurking menace aladdin ruining traumatic
kaiser router disturbed consortium registry essentially indicators refers lacking frenzy dismissed raphael exhibits
eagerly dealt fidelity roadmap temptation slack groovy uploading provision adopting costly compassionate expired
expressing amused rhubarb referral choke overdue artifacts resumes fetch chunk manipulation equals elastic interrupted
adores blacklist ruff transforms scopes reasoning adverse absent controllers responsibilities appropriately uncertain
reusable merge predicting imaginary rooted historically modes optimize starving monitors receipt median flaws
templates adjusted sanity downloading peacefully catalan frustration binder livingston modules mileage screwed
blueprint consuming examining pristine fulfilling guesses concludes sensible depart positioning caller costello
deficiency bearer calming breakable questionable plotting offended orient arches takers ubuntu dislike hides comrade
misleading romanian scissors rebuilding doubts arguably https prosecution disclosed traces hourly ancestry triggered
survives governing censored starry prone tutorials wrench unhealthy resigned attracts keychain felony isabelle aaaaa
unconditional login spitfire cropped docker align adventurous github intentionally casualty claudio alarms clicks
scans explode plugin rebound inferno chartered demographic occurring frustrating scenarios assessing shutting
regulated bosnia relevance lovelies savers encryption symmetry logged advertise mailbox polite figuring forums
abducted overhaul renamed undergo disruptive integrating oversized documentation secures collects snapping punished
jolie quoting duration withdraw corpus proxy dumping digits accents prettier prevents litigation benchmark klaus
underestimate colouring pivot constructive underlying questioned lengths incorrect dearly shocks neglected attracting
expresses childish torque regarded perpetual reactor distraction dividend unsafe conducts formats portage condemns
avoided analyzing stresses collin warped insiders customize gradually gloomy scheduling stuttgart joyous rejection
rotating alfredo saxophone supposedly distribute preserving angled varied progressing smoker desirable remotely govern
oranges rescues purely tobias sympathy occasionally encountered oversight freedoms exceed upward validation varies
echoes amusement julien lengthy swearing probability reclaimed craziest selecting graft tester augmented lighten
labeled timed limitations supplying denying shim fonts contrary filler territories unboxing reopened capsules overflow
pleasing selects blamed contributors efficiently struggled strat thierry crossword waiter alejandro repaired unclear
queries fascinated squared negotiate privately jigsaw imprisoned uncover sighted deception buffer apostle popup
occasional promoter rational solitary newer paradox redesigned salvage navigating rebuilt ashish modal betrayal
symbolic spilled clusters trusting explicit atleast chakra requesting doomed circuits permits floats declaring greedy
engraving functionality obscure unaware rapist proactive configuration mammal electron credentials requiring atan
snowflake judged notices strikers sequencing paradigm prompts noisy chaotic registering purge verification menus
raiser switches exposes citation pointless bookmark accusations witnessing gratis gnome constructing zipper grenade
neglect seeded algebra demanded considerations coded divisions shortest markus coward consist novice presses slist
margins problematic protections individually threshold cinematography foolish repeating comforting adjacent casted
contemplating elaborate illnesses quitting erase proceed mischief geared patents hunk decreased quantities hamburger
generates contagious volunteered drowned milestones differential stunned continuity incomplete reissue dominates
disrespect unwind conceptual continually cancels leaking pixels richer accompany smuggling ponies incorporate shamrock
contributes reversible oddly interchange conjunction conserve dummy dagger assignments unchanged expectation cheated
mentioning identities revisited scrutiny directs fortunately smiled upgrading explanations lacks sentencing chained
manifest shifted utopia prohibition catastrophic workspace obligation positioned impending cites generational fabian
evaluating justified analytical terribly punish instance compiled formulae persistence endorses converter differ
depicted projections negativity converting irrelevant exploding bullied spirited icelandic accommodate similarities
verify unstable contour histories expires idle successor heap thorough croatian listener onward skipping excursion
tempting uncommon splits enjoyment suspicion summed upwards exits combinations verb precisely shrink hesitate lowered
unlucky interacting homebrew preference traverse flips insecure pandas flawed allocation mocks condemned stating trait
deliberately foreground distributing intuitive tripping hooking irresistible lowering phrases averaging apologizes
watchdog emeritus phases clueless prevented serpent firefox chopping wakeup convergence heartbroken looming
undocumented indirect resembles screamed undo drastically simplify simpler trident insist mitigation wrinkles
traditionally accordingly robber tolerate retaining theoretical hopeless sideways refs enhancement fullest forgets
unexpectedly corrected publishes attach apocalyptic proofing betrayed allowance identifies reproduction cols
authenticity incubator hassle tranquil versa proportion launcher disastrous absorb limiting disappearing qualifies
crushes dreadful impose rigged recurring acknowledged refreshed reclaim watcher optimum wildly provisional lupus
stride incomparable broader interval lobbying murdering natives relates adjustment favors slated admired
administrators divergent sloppy respecting brackets exceeded translator ecstatic comply subscriber esteemed worthwhile
slipping helpers descendants adjustments translates benches domains vitality lowers execute reviewer sparkles licenses
budgets revamped rosen varying unusually contingent periodic factories kosher negotiation suppression endings phishing
penultimate abusing appreciates cautious relieved brainstorming eliminating descending complement weeping simplified
inception reopening intend llama lambda assorted restless hippo pointers mounts copied ironically minors possess
labeling doubling grandchildren utilize dysfunction gradient thingy favorited exposition masquerade exploit praising
insecurity prescribed abduction programmer clarify conditioned rounder clearer dragging distances smartest eviction
accumulation profiling bartlett abuses throttle disguised coupled niels connections suicidal alarming splitting
issuing resemble unborn bankrupt commenting averaged triggers sprinkles contacted alessandro strides wildcard skeletal
restart furnished latitude kaplan trailing primitive illustrate bounds jointly youthful defects structuring confuse
corrections regain distressed attributed conclude snippet acorn affiliated violating strangely tightly radius noticing
exited monsanto masterpieces notebooks modification boosted calculate assumed isin racket apparatus artifact
motivating diagnostics behaviors astounding honouring auxiliary johannes crypt anchors notion refill slider mocking
cores documenting applicable authored displacement leveraging backward scala headaches invincible magenta cheered
scrolls preferences introductory scorecard illustrates entities commands reinvent humorous accompanying violated
outright realtime equations obligations transformer auth coordinate considerable deliberate anticipate screws
proximity lookalike variants outdated marginal maintains convey encyclopedia handshake populated slowdown
registrations confirming perceived mingle orig longing signaling considerably accelerated prefers tolerant indication
friction lovable compromised reasonably arturo inexpensive mutation spanning unrelated noting assembling operates
unfold unpredictable directional irregular bulgarian minimize shortages cancellation salvatore submitting iteration
blindness reloaded copying powerpoint stubborn continuation safest forwards dumbass albeit advertised fused transcript
scrambled remnants exercising swapped logger contracting inherited exemplary repeats assure relocation fragment
sharepoint rollover counterpart alibaba consisting archival gathers premature snowball loudly nodejs provisions
attacker frightening contempt distract inheritance compulsory unsigned appreciating transitions acceleration
proportions accuse indicated renders disturb notified conclusions modeled bytes exiting fingerprint simplest
compressor apologise employ protocols harmed footprints insulting mutations nonetheless pipelines specifications
conceived weaker authentication hotness independently imperative stacking determining dangle whatsoever acos tends
needless choking epsilon alias exhausting seeding abstracts coordinating animate storing achieves ignores guarantees
bumping fright rounding utilizing exclusion enforce dependence negatively ticks strengthens incorporating dialogues
stalled sienna tactic realization composing squeezed insisted neurons fuzz packets insults interpret declines
pronounce sabotage scripted nodes mastercard inconvenience inspecting wiener willingness disadvantaged arrogant
quantitative reacting hurrah guarded occurrence obsolete sampler directive skipped baseline queues descriptions
caching trimmed kernel collectively calculated commended inverted agreeing piping behaving bluebird teapot typed
thickness attributes poorest assumption definite clutter inspect cleans conveniently adopts noticeable comparisons
reformed recreated intuition dummies divisional ominous transferring abnormal persist fiasco misuse suspend initiation
volatile proofs borrowing markings euphoria succeeded consolidation adjusting internally pairings designation duplex
stimulating shrinking outbound detecting servicing chameleon aggregate successive embarrassment translations
instability conventions eeeeee catastrophe fragments connecting atoms affinity accusing oppressed clamp transitional
timeout criticized misunderstood relies culprit mapped gladly compatibility behaved imitation rigorous remainder
scaffolding shorten racists migrate guido originated deleting florian captions separately constraints inaction
generators triumphant scaled downside disgusted assures radial complained opted expressive upfront prototyping quota
counterparts caribou blissful malicious applaud vague translating interpreted relying determines deploying partition
funnier farther whereas comforts clipper safeguard padded consequence mitigate brightness whimsical keyword imposing
falsely cherished compressed archived stimulate disrupting probable converts stale reversed redo motley presumably
affectionate retains upsets silently tweaks init allocated parity retained solves faults advises untouched acquiring
byte trampoline unnoticed peculiar mourns slideshow undermine waiver elixir bogus cooperate rethinking prelude
vigilant paranoid sanctioned octane segments passwords picker iterate agarwal dotnet frameworks cavity drastic
weighted automate uneven prelims rarest entirety enclosed epiphany restructuring gotcha dismiss thereby rectangular
illustrating polluted steward naive incidence roberta outraged inadequate laboratories hovering overweight sunken
separating weaknesses shaded crossings choked existent rescheduled unpacking fascists collapses migrating longs
poisoned processors drains temporal compose institutes distortion woken scanned regression indefinitely flushing
decreasing delaying vanished slowed downstream heirs criterion hadoop disregard finders conflicting expat ancestor
widget optimized accounted snippets examined enlightening singular defect enlightened newcomers howto routines queuing
scalable routing terminals warmups removable retarded conversions assessed fatalities xxxxx chromatic distributors
remover smoother exempt restriction douche recommending weasel subsequent excluding weekdays lawsuits asin harmless
permitted intimidating disappears aaaaaa soothe diagnose ticketing hierarchy degradation collateral bind pinning
timers winget enforced surrendered hailed calculations drained compositions naturals serviced swapping censor
irresponsible equitable manish putter lender worthless characteristic neighboring callback blocker boldly jordi
appalling alleviate overlay subscribed violate preserves intervals standalone parameters streamline skeptical
hypothesis proto unnamed inline flagged unification visualize absorbed detectors incompetent hardship matthias fedora
swallows influencing kubernetes endlessly mellon enriched geronimo labelled discarded stitching gradual mails rewrite
headless appleton gravitational receivers amplify frequencies eventual jansen separates overflowing fundamentally
informing spans silenced distinguish earnest triton highlighter macos factual horribly scandals enrich subsidiary
inequalities upstream clipped chunks installs extracts moritz dividing wrongly acknowledging negligence warrants verbs
altogether primed prompted shortcuts dumps meanings monitored freshness lunatic checker astral collaborators anchored
gustavo assumptions premise hysteria axes evenly analogue imperfect unmatched criticize shadowing parallels stomping
admitting clockwise counters bionic excluded tumbling geospatial descend singleton prevalent accessing redefining
complains disclose specification simulated participates disclaimer sphinx merged django mimic interpreting cursor
refusal widening pseudo favored tighten withdrawn regents prioritize lamont colorized usability broadcasts erased
paused relocated orphaned revise anomaly trustworthy linguistic slows cryptic swallowed starve webpage repository
invalid synopsis masking punctuation celsius faulty strengthened frightened isreal subscriptions tainted exceeding
benefitting dreaded bundled recognizable analyse tendency strata modernization sequences careless inherent extensively
null mocked fraudulent irrational exporting nugent walkout unsuccessful clipping inability observers brute
substantially quot defiant replying schwab utilized cumulative helpless ostrich condor abstraction jasmin attackers
excite violently exchanging replaceable filtering symptom wiggle melancholy perm arenas complexes firsts centred
recovers dotted traced avoidance haunts clones specified estrada combos keywords pruning sacrificing argued risking
likelihood hooligans procedural checkers collaborator tighter reviewers avoids recreating tentative customization
ideally customizable vastly reductions masculine offender foldable finite seldom nevertheless spades conv databases
singularity signalling unavailable informs interrupt coherent mistakenly specializes disappoints additive haskell
exploited probes stripping blanks triplets transmitted hysterical sarcastic royalties comps aggressively enslaved
encrypted infringement shaman divergence stamina inputs transcription peeking initials plugins simultaneous expelled
authorization bandwidth tweak estonian terminology gopher exchanged finalized meaningless shifter dialog complementary
averages spilling hover differentiate emit clocked mildly acknowledges whichever optimizing inscribed poking lifecycle
distilled inaccurate quotation exhaustion adored exclude keyboards swaps serverless merging lifespan intimidation
inactive exhilarating stewards linus blob expire exceeds consisted undecided compelled localized assert pytest implied
kwargs unittest modify integer permissions attribute deprecated annotations parameter datetime encoding explicitly
boolean classmethod filename prefix corresponding specify functools instances parser hereby unique override config
defaults arrays variables aliases scalar limitation debian redistribute exceptions constructor subclass tuples unicode
numeric namespace filenames parsing syntax integers nested obtaining staticmethod wrapper callable indices metadata
dtypes pyarrow iterable sublicense reproduce contextlib struct decimal encoded disable duplicate runtime append
whitespace parsed arbitrary ndarray itertools iterator threading incompatible subclasses pragma timedelta stdout
headers doctest builtin implementations suffix directories descriptor unsupported readable pathlib verbose subprocess
cached textwrap compiler positional manually recursive compute traceback validate stderr tempfile incorrectly
timestamp encode params fallback decode specifying timezone encodings newline identifier schema formatting compile
subset formatted undefined implements specifies executable lookup builtins offsets indicating configure codecs
optionally docstring configured invoked rename outputs omitted constants initialized compat semantics scalars
overridden modifications dependencies indent assign submodule mimetypes implicit merges pyspark interpreter debugging
computed weakref deprecation inherit cpython indexing separator overrides indexes filesystem inference terminate
dataclasses decorator padding normalized locale dependency definitions mismatch ctypes concat dataframe insensitive
shutil normalize backend accessed overwrite initialize inferred duplicated contrib representations nonlocal truncated
dataset importlib workaround categorical duplicates indexer importing ambiguous assumes appended buffers tkinter
localhost lineno distributions emitted propagate decoding derivative recursion initialization subdirectory suppress
dataclass globals decoded inplace recursively sparse writable descriptors pytestmark segfault bytearray handlers
argparse invoke terminated coerce operand truncate trivial submodules overlap immutable literals annotation pertaining
precedence serialized executing hostname implicitly termination formatter indexed decoder referenced evaluated
overriding notation dynamically timestamps warranties debianized readline behaves callbacks assertion inserted
specifier payload verbatim dealings foobar discard newlines inconsistent retrieve hashable arithmetic exported thereof
identifiers indentation mutable italic recurse contiguous groupby internals pathname corresponds lowercase unmodified
grouped symlink redundant computation arising tensor interfaces milliseconds calculation dirname dictionaries
serialization modifying invocation sockets regexp unnecessarily monotonic numerical extracted retrieved contextmanager
malformed liable delimiter inverse idlelib subtype ascending onnxruntime concatenate backslash governed differs
multiply stdlib serialize instantiated transpose repositories implies reshape correspond canonical unconditionally
namedtuple encoder nullable timezones unpack annotated initializer dedent reused pickling asyncio daemon endian
deterministic bindings resolving subtract inherits unreachable variance appending revert multipart resize compress
compiling unspecified memoryview codepath restrict prefixes overwritten readonly allocate slicing hashes partitions
mappings grouping underscore computer validator sysconfig succeeds normalization binaries datetimes frozenset
constraint interpolation defaultdict prohibited skipna asynchronous constructors buffered overlapping vectors chunked
contexts separators mutate validated astype buffering charset indented instantiation disallowed bisect lazily backport
conform unlink concurrent getattr parsers coerced divmod redirect rewritten iterations invoking symlinks basename
microseconds outfile prefixed proxies multiline docstrings propagated quantile nonexistent permissive herein accessor
preceding selector substring setitem invert threaded openssl redirected debugger iterating misrepresented plainly
protobuf monkeypatch copyrighted callers multiprocessing fetching pydantic booleans disallow specifiers markup aborted
cumsum fullname zipfile nonzero iterators wrappers roundtrip namespaces untyped underline dropna subcommand ndarrays
declarations tmpdir tzinfo fractions mutated notify increment dateutil copyrights assertions validity predicate
instantiate coercion caches configurable acknowledgment resolver suitability cython disables concatenation insertion
uppercase operands populate shortcut constructs unhandled foregoing aggregation symmetric concatenated approximate
parentheses inserting setattr flattened mismatched exponent datatype flatten nanoseconds metaclass whitespaces getter
parametrized coordinates optimizations forbid uninitialized similarly bitmap iterables setuptools batches
acknowledgement parquet fetched nanosecond parses itemsize sizeof macros decimals reliably tokenizer gracefully
mutually verifying pathnames bootstrap lookups delimited deletion multiplication trademarks constitutes deprecate
unpacked disabling invariant modname surrogate occurrences optimizer annotate unwrap deadlock fillna merchantability
pygments redistributed opaque browsers spacing microsecond commas verbosity getitem correctness datetimelike
validators prepend funcname isinstance placeholder fractional computes overflows directives subclassing flatbuffers
cumprod upcast subdirectories introspection bytecode spawned abstractmethod underscores spurious unhashable assigning
tempdir interfere deferred calculating heuristic indirectly ellipsis excludes matplotlib keepdims asarray ufuncs
sequential accesses ordinal timeouts deviation overwriting chunksize synchronous configurations histogram indexers
hashlib tokenize coroutine makefile callables duplication converters doctests backfill footer backends tensors
accordance filesystems evaluates renaming reachable propagation refactor pprint unbounded triggering cipher resolves
initializing serializer foreach redistribution reorder freebsd jurisdiction emulation patched truncation uncaught
referencing executor spawning diagonal analogous interp autoconf fileno suffixes tarball hardcoded yielding filepath
slashes unbound encodes initializers modulo successors validating unrecognized subcommands traversal mapper datasets
authorship consequential quantized backslashes simulate zoneinfo invalidate modifies descriptive unordered argmax
formatters classname cleanly editable portability subtree attribution lexers breakage hexadecimal nbytes unicodedata
subtraction suppressed distutils reconstruct percentile prepended latency partitioning identically irrevocable
incidental subgraph cloning uncompressed bufsize aliased shorthand mutating destructor maxsize parenthesis typename
maintainer floordiv matmul endpoint linker teardown chaining retries matrices elementwise credential iterated
finalization tracebacks deepcopy omitting delimiters superclass reload accumulated stricter derive consumes terminates
invocations transformations printf argmin polynomial expressly synonym arbitrarily unpickling strftime accumulate
assigns executes elapsed cloned scoped serializable hierarchical unpickled downcast emitting arange atexit syscall
detects ambiguity writeable replacements datapath representable verifies enumerate profiler sufficiently refactoring
toplevel exponential transposed inject coefficients waived multiindex paragraphs testcase maintainers retval binascii
terminating incremental endianness yielded inheriting unreliable primitives resetting reindex timedeltas changelog
defaulting hashing asynchronously compilers relied bytestring instantiating licensee signum miscellaneous
multidimensional vectorized extraneous divisor jurisdictions byteorder searchsorted unenforceable quantization
unneeded codebase typedef tzdata getopt dangling linecache emulate gettext modifier subsequently truncating subsystem
forwarded denominator coefficient extracting decorators abbreviation embedding resets disconnect configuring textual
namely mishandled cleanups importable rmtree abbreviated environ cyclic endpoints informational infile bigint urlparse
rewriting substitution inserts optparse inefficient redirects capitalize intersect kernels unequal refcount
consolidate appends fnmatch flushed errmsg satisfies bitwise installer unusable enclosing bounded natively opname
spaced backported millisecond unregister readability performant externally discouraged interpolate cummax affiliates
supertype alphabetically opcode approximation uniquely detach stacklevel preceded subclassed lexical toggle truediv
tooling statutory uniques fastpath enforceable preload redirection subtypes valgrind prepackaged renames unaffected
patching permutations accessors alphabetical midpoint positives exitcode throughput startswith waives amended argsort
distributes regressions consolidated alleging counterclaim revoked breakpoint modifiers finalize selectors transmit
uniformly equivalents faulthandler discrete idempotent numerator inexact additionally technique unreadable invokes
qualname forked sender getters queued isolate malloc prohibits dashes validates disclaims listlike netloc loaders
corrupted licensor manipulate deflate whence localize passwd subdir descendant intercept semicolon quantize
reproducing overloaded ciphers authenticate losslessly predicates widgets partitioned stateful serializing schemas
semantic evaluator disclaimers idxmin conjugate categoricals grouper manpage hereunder cryptographic errored
refactored longdouble derivatives reverted disclaimed speedup executables conforms locales realpath excinfo unwrapped
urlopen unquote restores predefined nonempty importer casing rotate parens overwrites allocations bgcolor completions
synchronously interpreters denote datatypes deserialized comprehension dataframes sampled substr interoperability
putmask ngroups surrogates overlaps uninstall incurred construed subroutine deprecations coercing constitute inspected
blocksize architectures decodes indents mimics collisions modulename retrieval conforming registers statically varargs
equivalence shebang repetition entropy sorter configs parallelism discarding backticks arcsin arccos asserts folders
asanyarray notably forwarding plural differing finalizer decoders transient proceeding isfinite nonnegative underflow
allowable structs posixpath heuristics rightmost subprocesses unescaped ndtype arctan resultant setters indemnity
infringed tokensource unquoted testsuite superset fromstring sqlite inconsistency exercised segfaults complying
clarification flakiness cmdline triples offending repetitions hyphen backlog wildcards coerces checksum hyphens
outlined incremented dereference unaligned overloads denotes synchronization monotonically deltas enumeration widths
backtick psutil inferring aborting deserialization infers latent reputation unintended logits recarray vendored
transports encodable tweaked deletes fileobj colons blindly methodname quantiles reciprocal multiples unaltered negate
reentrant unambiguous quadratic untrusted uniqueness normalizes leftmost dunder systemd aggregated disambiguate
homogeneous concurrently deserialize stacktrace discards endswith decrypt transferable resample reindexing caveats
alphanumeric asserting reordered subarray standardize coroutines wording restrictive stringify hostnames
parametrization adaptations aliasing normalizing subscript seekable finalizers numbering continuations preset
alterations workarounds strptime tolist abbreviations prohibit radians generics bootstrapping insertions estimator
synchronize dayofweek erroneous concatenating alternatively dissemination assembler nunique prerequisite infringes
revisions distinguishing hereof malfunction reproduced stoppage straightforward resides parameterize lexsort arraylike
tarballs iterates onerror tarfile decompress unbuffered abspath summarize programmatically unclosed winreg opcodes
outermost memoize regenerate contextvars multiplied subnormal quotient exhaustive disconnected substituting
segmentation erroneously picklable permutation virtualenv parametrize typecode deletions coalesce kurtosis scatter
permissible usecols factorize truthy allocator fortran datetimetz bugfix buildbots precedes querying breakpoints
stylesheet zeroes divisible copyreg dispatched quotechar adhere lookahead subsets interpolated percentiles covariance
disallows numerically classmethods unpickle subinterpreters intrinsic reordering binomial aligns replicate reusing
bypassing thresholds ineffective discoverable codepoint versioning disclaim benchmarking localtime privileges isscalar
swapaxes retrieving omission numexpr regrtest ipaddress msvcrt basestring subpath placeholders subtracting hasattr
maxlen triangular insufficient substituted traversing lambdas scheduler defaulted fromfile innermost fetches separable
pairwise returncode forking initializes residual probabilities retried chunking isnull passphrase linalg sublicensable
hashed unstack denoting capitalization propagates hereafter durations authorize vander proprietary translators fsspec
weighting overrun dirpath reprlib slowest tabsize octets shortened unterminated redefinition cancelling linenos
httplib linesep encoders zipimport interactively reproducible linearly associating lenient reraise infinities
manipulating decompression enhancements recast retrieves difflib originating cutoff vertically capitalized datagram
injected grained broadcasted mismatches unbiased clipboard tabular dimensionality pytorch skiprows vstack
reconstructed lowercased interleave bypassed testcases subtest attrib needlessly semicolons tzaware upcasting libindex
buildbot substitutions rationale queried digests decompressed connects urllib maximal estimation backtracking
executions looping redefined duplicating regexes violates matcher similarity syntactically prematurely userid
substrings incorporates boilerplate localns parameterized mangled pruned cartesian clustering ipython micros batched
hardcode aggregating ternary testdata generalized constrained nlevels concise copysign allclose chardet shrinks
codepoints resized linspace preprocessor inversion dashed designate simplification tokenizers conditionally
retroactively refcounts improper copyrightable nopython styler flushes linenumber cflags computations selectively
configparser dialect timeit preamble unsorted mainloop nonexclusive clauses semantically globalns completeness therein
originates aggregations iterative periodically deduplicate sequentially subplots boxplot decomposition voluntarily
detriment distro restricts correspondence reindexed reshaped overlapped severity usages inherently libtool allocating
rollback sandbox keyring dispose strided prospectively polynomials subtests lockfile nanops bugfixes practicable
enforceability typographical delegated redefine complies freeing relpath unparsed getaddrinfo escapechar stateless
prepending doctype localization logistic multiplier superclasses threadsafe argname unchecked interprets tracemalloc
authenticated semaphore heterogeneous linkage unescape likewise testfile invalidated signifies suboptimal
inconsistencies rebinding customizing pluggy indirection pasted shuffled commutative executors denoted pathological
invariants suffixed colname redistributing beforehand freqstr bitmask multibyte spellings runtimes backports iscomplex
scrollbar autogenerated urljoin propagating filehandle aborts hashtable pointwise libmissing curses thereto
anthologies automake curdir isfile weakrefs tzname socketserver doublequote shadowed encapsulates conceptually
standardized fontsize interrupts clobbered negatives pickleable stringified transparently fspath positionally reverts
increments serializes reloading restarts summation inlined recurses parametric subplot incrementally factorization
revocation irrevocably affirms normalizer tokenized undesirable distort notnull signbit solver prereleases
conspicuously licensable augment degenerate dispatcher singletons readlines spline cdouble hstack adapters fastparquet
vecdot subarrays deallocated dispatching depended pursuant bigmemtest sublicenseable consented pseudonym
understandings truncates mkdtemp loopback suppressing bypasses faithfully precede strictness dictates pickler
unregistered termios completer pkgutil waitpid recompute medians mantissa multiplying calculates frozensets unwrapping
iteratively signify ephemeral reimplementation initiate subdirs covariant bookkeeping recursing accumulator
materialize statistic skewness eigenvalues intending inconvenient interruption rdivmod rsplit alphabetic fillchar
figsize colormap entrypoint mismatching suppresses prerelease encountering negation indemnify supersede contributory
huggingface broadcastable scoping declaim copyto commandline improperly unrestricted transmits integrations
discriminator discourage altering preferable certifi embodied spawns constituting wherein awaitable prevailing nettle
toolchain filetype reraised compiles unresolved sortable scripting pasting ordinals distinguishes lineterminator
plaintext fallbacks srcdir cosine smoothing simplifies unambiguously rotated interfering emulated variadic certfile
namedtuples incrementing consts unorderable approximated decremented prompting hypothetical narrower lexicographic
dereferenced zipped restarting checkpoints introspect analyzed manipulated unscaled retrying elects likeness confer
consents abandons slicer granting resampling permissively resampled customary shrunk exclusions dayfirst sharex
typevars specialization canonicalize bidirectional cudart tmpfile syntactic dstack hsplit sublist nonstandard
cryptography undecodable incompatibility csingle memmap errstate nditer subpackage roundoff unstructured distros
tzlocal roperator testfunc fuzzing packagers subinterpreter libidn mutilate assent sublicensed embodiments undone
subscripts summarized redirecting utcoffset tracer unimplemented defers inheritable loadable topmost getpass
proportional compensate payloads removals hardlink metaclasses comprehensions keyfile asdict decrement initialised
topological asserted restarted cacheable parseable paging contextual horizontally deadlocks mutates randomness
theoretically uncomment collation typecodes dispatches allocates pseudocode parallelize decryption colnames gaussian
rescission contravention overtly ineffectiveness invalidity relinquish surrenders contemplated motivations emulates
groupings mangle interned notifies pretrained subgraphs coords preprocessing tagname tzoffset recons branching negated
conftest temppath clobber testdir relicensing renamer tznaive libalgos httpserver shareable subversion nonsensical
sanitizer refleaks doxygen derogatory assimilated topography fixation fixations phonogram demarcate mutilation
cinematographic pamphlet recitations prejudicial devised choreographic rebroadcast encyclopedias phonograms
commercially rewrites abruptly intermediary ntpath attaching usefulness xmlrpclib frontend charmap exponents dubious
fullpath minimizes alters marginally flattening importers argnames decreases unblock sockaddr newname reparse deduced
reassign annotating untested batching interacts outputting replayed exponentially programmers expiration materializing
statuses unparsable plotted classifier piecewise misbehaving possessive squeezing hexbin unstacked residuals
discretion layouts lossless enforces infringe deliverable embeddings exporter resolvers locator templating forcibly
tomllib maxima obtains repeatable vsplit loadtxt typeset decodable establishes subparts deprecating coercible
inaccessible deficient xfailed reinstall zeroth unraisable resurrect cumbersome pytables versioned lexsorted aligning
groupers lvalues indexable urlsplit dialogs libssl libgcrypt distributable libxslt settable dirnames gunzip summaries
uninstalled idiomatic attrname multicolumn enumerated ncurses quartiles ratios modulus resumed staticmethods timings
equivalently behaviours doubly syntaxes alternating emulating subtracted unencrypted capath minimizing predecessor
mimetype texinfo patchlevel mangling usernames deactivate alternately materialized cardinality encapsulate flattens
firstlineno optimisation mimicking misaligned quopri disjoint typevar deduplication cloudpickle checkpointed
overloading expiry persisted backoff instruct comparator orthogonal unmapped deferring sparsify timeseries preprocess
sharey optimizes setups ensured circumvent orderings numeral deduce upcasts enumerates differentiating tokentype
hierarchies tooltip lookbehind changeset iscomplexobj parenthesized categorize printoptions linefeed multithreaded
monkeypatching consectetur adipiscing enforcing deallocation categorized trimming weekmask unittests computers subarr
infinitely activating differentiation misspelled capsys atomically refrain arises unhelpful yanked preparer ensurepip
stashed gzipped manipulates deduplicated collapsing derives socktype dialects sensibly rawdata syslog deviations
overflowed nominal bisection argtypes clamped blockwise underlined interspersed traversed subname astuple semaphores
securely optname simplifying pstats divides docstr delegating calibration newargs invalidation nullability numerics
aggregates granularity regenerated persists intends whiskers multiclass regularization softmax clarifies interrupting
inferior attaches downgrade aggfunc startrow startcol recursed specialised yearfirst misconfigured reducer coalescing
reproduces exhausts pertain conveyed reuses unprocessed presently pygmentize unassigned glyphs splitter ylabel xlabel
instrumentation pyopenssl fragmentation clashing parametrizing inlining unobserved isclose forcefully deselected
reversing gufunc transposing trivially mathematically justification upsampling fullmatch tsframe jitted omissions
kludge falsey npvalues testable licenced relicense originate percents setlocale altsep containment weakly plausible
ignorable writelines endpos reconstructing terminators unencoded inclusions argspec basedir basenames preferably
feasible logarithm inadvertently extensible prefetch pylist unpickler cadata fieldname mutability fillvalue waiters
unblocked wholly fancier bounding scrolled decompressor exclamation resuming setdefault unqualified narrowed
simplifications hexdigits listdir annotationlib columnar windowing nondeterministic correlations synonyms parallelized
computational decomposed scaler estimators postpone consecutively reorganized hasnans daysinmonth xticks concatenates
rerunning interning canonicalized roundtrips appropriateness validly defective interleaved mirroring adheres
disallowing dstoffset notations quantifier traverses triplet tunneling pooled dotless tiktoken approximates precisions
supplementary implementer relativedelta moveaxis determinism newshape diagonals tolerances subdtype reshaping
imprecise pythonapi readily ampersand metacharacters licensees extant nargsort datetimeindex datelike rvalues
populates intelligently designates cookiejar normalised redirections proxied imitate pauses initiating libassuan
wrongs libdes rlcompleter libdir webbrowser junctions simulates constructions convoluted memoized setstate loosely
rescan keyfunc pyexpat modpath summing liblzma cafile sslobj tedious subkey enqueued eliminates ambiguities
subsequence indice purposefully accumulates filecmp vertex significand unnormalized subscripted munging speedups
evaluations reaped successively preexisting locating observability allowlist finalizes thresh uncached plotly resend
outliers univariate hasher courteous longtable pivoted populating mydict sortedness alignments tokenizing suffices
structurally negligible accumulating infringements addendum statute provisionally obligated adjusts fusions unmasked
symmetrically magically newobj lexing colorama deviate numarray dereferencing authoritative botocore legitimately
messes parametrizations freezes colorsys supersedes traversable roundtripping parsable defacto basetype induce quirks
unmask downcasting communicated licensors compilations listlikes windll redistributors randomized subpattern fileinput
arcname tarinfo debugged saturation prepends complication consulted newpath functionally clsname canonname bytecodes
lastline firstline preformatted vertices variability zipimporter halves promptly bracketing kwonly errcode smtplib
constrains progressively minimized reformatted synched intervening subitem scrollable funcdef indiscriminately
instantiates undetermined introspected estimating associative datasource correlated refreshes crosstab customarily
comprises intercepts multirow synonymous binning empirical systematically excessively declarative autodetect pragmas
canonicalizes elaborations reinstated perpetuity negligent timesteps reside installable unicodeoutput initialise
pythonw generalization keynames meaningfully munged multithreading roundtripped factorized libpath convolution
unpleasant unpickleable invalidates interpolating filelike confuses patcher descended authorizes accompanies pertinent
tzinfos wintypes ttinfo localizing libjoin consolidating expecteds invalidating unquoting replays bracketed tracers
signalled auditing attachments interpid circumvented localisation
""".split()
