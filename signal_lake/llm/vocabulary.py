"""Common words of source code, settings and prose, most frequent last."""

WORDS = """
parquet underline bins degrees callbacks reporting granted validated central flow collector rate timer redundant protocols calendar clock executor
markers interp isfinite rmod functional bools abcdef repeats programming goto reflect defer undo interpret prevents nanosecond mro signals moment
formatters consecutive sysconfig exponent invalidate channel byteorder menu endian descr linked sec say inclusive party converters omit triggers
retained filtering bogus skew developers allclose appropriately ratio six protobuf score accessor clone occurrence authentication underscore perf
originally casts generators saving placed controls fewer plot equiv uppercase indirect loss classification whereas race splitext renamed rtruediv
practice quantize preserving shorter utilities cli horizontal computes updating checker malformed atomic star ident connections expanded submodule
obtained quick edit completed threaded wasn specifier indentation monkeypatch overlapping decreasing intermediate decorated reorder protected
unordered forms operate intervals ver symbols acceptable completion gather significant argmax bitwise unwrap displayed ddof giving improve indexers
act batches getstate separators nonexistent rsplit recv colon nanoseconds near ranges joined sliced subclassing train pydatetime routines nice dec lit
tobytes walk reject reconstruct security weekday yellow tolerance impossible approach qualified distributions finder who folder normpath framework
errstate sensitive front writeable alter triggered profile multiarray prints fusion partially tan returncode pytz modifying interpolation trivial
distinguish keeping iterations existent service transformed validators charmap anchor relies decimals referenced instantiated detection cleared eof
applymarker evaluated tool symbolic shall kinds button age idea uri conversions huge buffering unnecessary download overhead legal dateutil mkdtemp
toplevel accumulate defs notation heading think milliseconds nano fragment segfault backslash beyond slash getcwd introduced routine storing ideally
transformers concurrent eventually argsort documented strategies agreement deterministic differences samples observed getpid rfc addresses seem
dynamically calculated quit commit allocate released answer tile merged disallowed determines differs modification filling alt guide coercion soon
views payload exported temporarily microsecond reports lru predicate highest udf editor terminated tried permitted waiting automatic calculation epoch
measure europe weird stores experimental setstate gui filtered mutate packed submit distance sending gzip deque rounding history isdigit singleton
performs cursor scipy strong throws scan bare maintain bias strictly building shallow conditional alternate shares decide executing pep whenever
prefixed consume languages isolated entirely linspace tasks removes pdf pickled streams exercise refers selector odd applying border delimiter
password efficient sync implicitly increment overriding insertion abstractmethod workaround concrete grouping potential asyncio behaves elsewhere
serialization isin generating structured manual gateway effective hooks widget slot analyse quiet candidate delitem glob testcapi rsub computing newer
plugin kill lst mechanism distribute jvm accessing safely sizeof partitions discussion destination attempting statements notna draw held stripped
implementing far pkg datatype blocked fresh removing pid eggs completely perhaps iinfo multiprocessing percent excluding docstrings inconsistent
resize hand italic constructed latter internals listlike supposed cmp constraint allocated themselves caches constructors chdir comp worker slicing
satisfy structures addr attention circular spawn squeeze often compress vertical sized remain figure behave nbytes archive canonical cut pprint fork
microseconds tseries black rmul compressed supporting xyz dup timestamps integral presence randint floordiv ellipsis respectively quantile designed
uuid pacific qux validator training emit localhost radd respect defaultdict increase steps expensive ind strftime variance providing ways mostly
precedence ort machinery reasonable meant attach weak replacing primitive conv independent redirect pick matmul skipna area shuffle attempts funcs
grid listdir constraints largest booleans week configured ending subtype states mgr wise unary npt handlers remains slightly computation replaces
prefixes incorrectly helpers among necessarily libraries especially easier potentially accessed retry interpreted torch successful numerical leak
defining cell inherited scripts stdlib usr pydantic lowercase yields dictionaries disallow exclusive lang cond upon ignores links xxx insensitive
retrieve linalg caching hack chunked differently rely identify runner abcde shown shows sanity foobar vectors clip parents smallest guarantee parsers
interactive entity processes modes onnxruntime cumsum patterns image font aligned cython wheel avoids recursively succeed transfer ssl hostname dirs
layout binding elem responsible finished quotes descriptors backed timezones recommended yes beta guard recognized prefer quite slices becomes sock
provider escaped anyway identifiers direction segment req home mllib streaming strategy wide preproc initialization remainder skipif opening ever
chosen family mix finalize separately progress copying rich suitable normalization bases intersection reported ascending posix cos incomplete dst
although marked conflict getregentry wikipedia omitted requirements caught caused truediv pytestmark apple letter dest letters lstrip net shapes popen
pending factor isdir filesystem minutes darwin proc appears occurred ravel allowing mozilla delay units uniform virtual goes utility simplefilter
streamreader incrementaldecoder streamwriter incrementalencoder taking desc conn fetch places illegal moved agg affect digit colors unset lazy rep
wrapping filters convenience away charset appended failures nearest refs silently latest writes generates processed trip lost inverse green
contributors mismatched depend excluded preferred reasons guess initializer generation terminate limits argparse keyboard await describe statistics
overlap cancel dicts trim abort hint compared operand retain white comes blob auth algorithms invoked reached kwds opened buffered collected
contiguous care parallel installation deepcopy stats bottom mapped sometimes branch unsafe evaluation importing setter coding fraction invoke
aggregate hit dense queue optionflags tries namedtuple isfile rmtree hence xff unlike alive xml deal grouped performed span blocking detected capture
early decoded receive debugging weights layer serialized definitions alignment assuming sentinel ambiguous datetimelike lead versionchanged mac
sources prepend sorting whatever metaclass embedded prev quoted disk literals loading hard kernel divide square wiki matter garbage commands inserted
cwd captured boundary differ policy google optimize specifically members infinity datetimes pickling consistency subtract sin chr positions threshold
packaging opts finite nans dont propagate nonlocal newlines render flatten success purposes errno looking middle conf dims easy average reduction
regardless why detail fname requests pointer ready frequency duration zone readonly combinations matched passes fact hide comma tail subsequent tables
updates iterate registry components described requirement median rst page converter minimal term nat compression infinite filled ignoring shell
dimensional invert indexed site dependencies norm annotation task optimized stuff backend prompt qualname ceil authors testmod globs email speed
resolved successfully ufunc sense earlier skipping ord blue refer tzinfo comparing idlelib locale variant dropped hours corner keeps itemsize
duplicated dependent idle mutable become four preserves fmt holds marker expects bold optionally magic kept minor assumes truncated writable getting
older dropna represented account xor produced builds executed alpha dist sent finish comparisons multiply interrupt abcd come computed sig configure
highlight fake delta styles directories notice fine tkinter printing pure nor priority dispatch seems adjust locations distinct nonzero amount
immutable declaration pseudo blank pretty dti shutil destroy abspath incremental fileno roundtrip track serialize broadcast assumed const typ shutdown
printed swap basename causes conditions assigned minute guaranteed component klass divmod neg little localize faster tags hidden encountered inline
systems mkdir visible network dimensions failing alternative reads combination prior purpose records tab bygroups reuse tslibs kwarg problems void
semantics ext unchanged center prod div registered device started derived utc occur choices iso calculate git coerce fillna dimension occurs summary
nulls rand determined increasing reindex seed separated hypothesis author events csv combined concatenate typically discard initialized rule breaks
generally normally past overridden container terminal suite expressions translate indicate half typed masked edge expr indicating chunks coverage
ctypes database looks member settings gen smaller ctx decoding port limited repeated eastern meaning multiindex matrix proper loader seen defines
cycle evaluate contained pow height dependency specifies rank specification treat important certain intended dim converts optimization resources
undefined closing urllib export async hex immediately latin template aren document applies follows combine background compiler functionality monotonic
followed memoryview impl lock leave internally overwrite higher unsigned padding align cross tools setdefault replacement going statement turn
overrides formatting equality unix mypy throw pipe maps truncate separator signal depth share formatter further deep quote stat importorskip intp
ensures dataset mimetypes spaces ends dynamic linux readable dataclasses raising scheme red choose program java twice locals unpack platforms push
stable major sizes copied selection ordering interpreter counter skipped sparse problem lengths transpose codecs signed remote depends recent plus
seek direct implementations marks changing dataclass several logical pad didn construction permission hour tensor pool power cmd stdin sequences
arithmetic floor implicit symbol warns machine casting verbosity formatted usually compiled vars weight argv relevant desired hashable onnx linear
indicates tolist begin trace restore lineno hook specifying opt naive weakref manually digits contextmanager converting buffers implements graph
response multiline represent recursion encodings imports proxy identical simply follow entire updated frames listed indexing fall inferred crash
readline sqrt codec groupby bugs project packages bind unused dot resolution tested world imported doing fully adds beginning others docstring headers
likely along preserved nullable cat third backwards models saved distribution scale duplicates axes inherit link accepts thus caller chunk indexer
shift switch neither ret overload deleted copies addition host supplied had static prepare dump box children tell spam extended decoder encoder
together sign creation associated selected mul dates vendor frozenset big attrs active unlink executable patch maxsize gives normalized trigger
division processing counts aware detect assign making incorrect mismatch received meth pull corporation expand console low runs origin bits splitlines
scope frozen cpu indent vector master forward represents seq tag threads unable few descriptor wraps possibly across suppress outer requested
initialize previously isnan much comments everything configuration post getvalue inference std subset algorithm pack scalars loaded sleep consistent
newline rules hold isna constants flat execute having chars taken backward recursive remaining move starts choice application representing sep
features outputs xfail engine individual terms mixin offsets subject identity punctuation checked reversed dedent therefore mock tempfile behaviour
accepted best consider appear month things probably inplace particular merge replaced head ndim plain thing broken high factory callback domain tmp
whose vals operators disabled importlib bpo rstrip native decorators able won according send partition blocks happen bytearray exclude good issubclass
src feature nodes outside formats flush cpython produce happens validation storage categories math setitem leading fit structure depending subprocess
arbitrary floats year legacy users fix messages textwrap socket did handled incompatible treated client working fallback trying env execution
resulting properties install chain exec builtins references definition pathlib buf pairs really pair positional whole tree regression handles batch
section indexes decorator properly rename slow enough applied separate larger creates considered timezone installed levels verbose misc prevent
implement microsoft rest put shouldn body resolve equals ops parsed diff ints points hello ids versionadded cols dumps performance cached pragma
description groups clean perform enter filterwarnings encoded doctest dummy asarray baz color resource bounds though minimum auto meta bin difference
reading lookup child external fast window address almost threading adding eval provides inspect lexers connection itertools enum trailing pip query
appropriate transform lexer documentation tear included contextlib pre days modified look includes server logic inf attempt temp cover floating
condition starting dirname free seconds subclasses report timeout know slots win temporary release better positive general title abstract word
normalize collection wait parts made keywords action stored effect arrow let labels loads entries returning day exact identifier creating handler
extensions wrapped parsing give related paths enabled your globals accept compatible unexpected status schema own iteration connect iloc assignment
txt inner preserve regular product assume codes extract display underlying sample representation reverse against pickle longer force changes environ
absolute app private previous expect words notes very various loc comparison maybe define proto operations expression precision complete makes
variables logger again cleanup builder libs signature concat gets modify tokens allows contents built similar known exactly place writer around bound
api however endswith stdout environment determine enable stacklevel orig dataframe record explicit filenames node checking step yet anything flag etc
construct sets automatically script docs due assertion rather initial disable logging categorical shared spec duplicate space bug setattr pos metadata
pyarrow later help repeat every reshape greater interval decimal rights pygments takes reader event handling please overflow compute small pattern
stderr team indices zeros inside thread lists staticmethod mean lib corresponding written rows ref relative drop something necessary ser struct
unsupported versions setup collect instances matching provide width cause total inputs control loop isn json maximum conversion debug side upper rng
require syntax verify round catch uint reduce correctly including abs three useful period closed sql aliases itself location fixed converted nothing
manager ordered position top save traceback register slice fixture delete mixed mod ones wrong checks changed library ignored short whitespace
generator var suffix compatibility specify header partial limit public unit matches hash content stack safe supports iterator getitem command wrap
actually ascii nested access constant usage times explicitly produces were protocol comment passing within interface operation periods builtin mask
exist store well never off model characters freq per equivalent raw category failure validate entry fill html negative literal modules alias infer
parser pyspark token fails might functools elements dev row complex spark those constructor strict numbers select existing deprecation override less
final generate filter calling until url our params contain subclass compare needs byte session reserved view real integers col unknown during
namespace means basic how running wrapper least bad search exp reason stream noqa generated ndarray char compile fields err reset done dictionary
compat request package label apply correct directory exc character log via windows kind down bit form iterable tuples arr classes currently arange
unique below doc setting custom offset removed defaults calls large containing insert classmethod escape what about extend their style global way show
null axis old parent generic double sum strip idx many element examples directly got another failed behavior clear config flags extension timestamp
filename once being numeric scalar take actual allowed enumerate timedelta keep needed results through lines created named binary above buffer
platform reference provided process attributes most still agreements memory over exceptions prefix shape field possible dtypes extra mapping exists
target ownership table iter unicode system governing full build want agreed regarding boolean cache astype dir normal parameter option implementation
law back too sort block zip warn special raised limitations uses operator union express utils utf part sorted compliance variable even decode lower
state foundation bar local arrays files implied contributor multi licenses permissions num val long attr point such cases param now startswith change
works simple finally following res regex group apache based been handle applicable options avoid callable issue encode collections include second fail
them added returned could load zero runtime issues cast available pop warnings between details deprecated annotations close allow column original exit
sure columns random arg whether passed yield standard distributed encoding stop already helper sub util would requires obtain internal del left
hasattr methods nan root item next property software mode strings continue present always contains update specified current min arguments implemented
keys parse defined common writing parametrize language cls break otherwise just date they ensure parameters sequence missing keyword obj multiple
called right core objects super unittest series github source message www find map convert abc licensed context valid last supported functions level
replace remove datetime foo order since user run two its doesn don additional split note kwargs different repr optional open example write each both
line bytes count length items instead these instance func found print because integer http skip info lambda where then than before without read unless
argument mark given there specific here max getattr pytest need while errors information into end frame after was out output some text cannot key
required size time also typing either single invalid under com input dtype attribute sys call msg you work future warning does start returns names
ignore exception testing see tests pandas empty https code method non path org types license format like join same tuple array create any make number
copyright support using add first base elif must dict args new numpy module main other append which more function match used float bool have has may
raises will isinstance but pass expected case index values equal copy python init range should check when version try result default can only len
string file one object raise set except use list data int are get str assert that all test value else type false true self this error none return name
and class with not the for def from import
""".split()
