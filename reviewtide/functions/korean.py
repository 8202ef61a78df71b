"""Korean closed-class word lists and morphological rules for extracting candidate noun stems."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.functions.text import from_code_point

_FIRST_SYLLABLE, _VOWELS, _FINALS = 0xAC00, 21, 28
_FINAL_NIEUN = 4
_FINAL_RIEUL = 8
_FINAL_BIEUP = 17
# The final consonants ㄵ, ㄶ, ㄾ, ㅀ, ㅆ and ㅎ, which occur in verb stems and in the past tense but not in nouns.
_VERBAL_FINALS = (5, 6, 13, 15, 20, 27)
_ZERO_WIDTH = r"\x{200B}-\x{200D}\x{FEFF}"

# Particles with one form after a final consonant and another after a vowel, and those with a single form.
_PARTICLES_AFTER_CONSONANT = (
    "이|은|을|과[는도의]?|으로[는도만의서]?|이랑|이나|이라[고는도서]"
)
_PARTICLES_AFTER_VOWEL = "가|는|를|와[는도의]?|랑|라[고는서]|네요"
_PARTICLES_AFTER_VOWEL_OR_RIEUL = "로[는도만의서]?"
_INVARIANT_PARTICLES = "(?:에서|에게|한테|께서|까지|부터|보다|처럼|만큼|마다|조차|밖에|에)[는은도만의]?|도|만|의"
_MAX_PARTICLE_LENGTH = 3

# Ambiguous particles that are equally likely to be the end of a noun or of a verb, respectively.
_AMBIGUOUS_NOUN_ENDING = "[만의로과와랑]|라[고는서]"
_AMBIGUOUS_VERB_ENDING = "[는은을]|네요"

# Conjugations that turn a noun into a predicate: 하다 and 되다 (do, become), the copula 이다, and 스럽다 (-like).
_PREDICATE = (
    "[하되](?:다|고|게|지만|는데|는|면|니까|네요|세요|겠.+)|[해돼](?:요|서|야|[보봤주줘].+)?|[합됩입]니[다까]"
    "|(?:[했됐였]|이었).+|이에요|예요|이네요|이다|인데|스[럽러].+|스런"
)
# Light verbs often attached to a noun without a space: 나다, 받다, 드리다, 시키다, 있다 and 없다.
_LIGHT_VERB = "났.+|나(?:요|서|고|면|는|네요|지만)|납니다|받(?:았.+|아요|아서|고|은|을)|드[려립렸].+|시[키켜켰킨].*|[있없].+"

# Verb and adjective endings: polite endings, other unambiguous endings, and connectives that also end some nouns.
_POLITE_ENDING = "니다|[아어여해돼네세예에워려와봐줘나까군데지]요"
_VERB_ENDING = f"{_POLITE_ENDING}|[었았겠했됐있없좋않같많][가-힣]{{1,3}}|지만|는데|니까|어서|아서|으면|면서|죠"
_CONTRACTED_ENDING = "[려져쳐혀겨켜워와봐줘]서|더니|더라|려고|도록|거든|던데|수록"
_CONNECTIVE_ENDING = "[아어여겨려혀쳐져워봐게며]"

# Conjunctions, adverbs and pronouns, which look like bare nouns.
FUNCTION_WORDS = (
    "그리고",
    "그러나",
    "그런데",
    "그래서",
    "그래도",
    "근데",
    "또한",
    "게다가",
    "결국",
    "일단",
    "우선",
    "먼저",
    "정말",
    "정말로",
    "진짜",
    "너무",
    "아주",
    "매우",
    "엄청",
    "많이",
    "조금",
    "약간",
    "거의",
    "제일",
    "가장",
    "훨씬",
    "역시",
    "아직",
    "이미",
    "벌써",
    "이제",
    "다시",
    "바로",
    "자주",
    "항상",
    "계속",
    "그냥",
    "전혀",
    "특히",
    "그대로",
    "이게",
    "그게",
    "이거",
    "그거",
    "이건",
    "그건",
    "저도",
    "저는",
    "제가",
    "나는",
    "내가",
    "우리",
    "저희",
    "이런",
    "그런",
    "어떤",
    "모든",
    "직접",
    "함께",
    "같이",
    "솔직히",
    "확실히",
    "빨리",
    "천천히",
    "금방",
    "자꾸",
    "가끔",
    "살짝",
    "별로",
    "상당히",
    "굉장히",
    "충분히",
    "완전히",
    "여전히",
    "오히려",
    "무척",
    "워낙",
    "미리",
    "따로",
    "새로",
    "아예",
    "드디어",
    "이렇게",
    "그렇게",
    "어떻게",
    "다른",
    "여러",
    "다만",
)

# Stems of common verbs and adjectives whose short forms look like bare nouns. Stems ending in ㅂ are irregular.
_VERB_STEMS = (
    "가볍",
    "걸리",
    "고치",
    "귀엽",
    "기다리",
    "길",
    "깨지",
    "꺼지",
    "나쁘",
    "나오",
    "낮",
    "넓",
    "넣",
    "높",
    "누르",
    "느끼",
    "느리",
    "늦",
    "닦",
    "더럽",
    "돌리",
    "돌아가",
    "두껍",
    "들리",
    "들어가",
    "떨어지",
    "뜨겁",
    "만들",
    "맞",
    "먹",
    "멈추",
    "모르",
    "무겁",
    "바꾸",
    "받",
    "밝",
    "버리",
    "보내",
    "보이",
    "부드럽",
    "비싸",
    "빠르",
    "빠지",
    "생기",
    "쉽",
    "시끄럽",
    "싸",
    "쓰",
    "아깝",
    "아쉽",
    "얇",
    "어둡",
    "어렵",
    "열리",
    "예쁘",
    "옮기",
    "작",
    "좁",
    "짧",
    "차갑",
    "켜",
    "크",
    "힘들",
)

# Bound roots of 하다 adjectives. Reduplicated syllables, as in 튼튼하다, are detected by regex instead.
BOUND_ROOTS = (
    "가뿐",
    "궁금",
    "깔끔",
    "깨끗",
    "난감",
    "따뜻",
    "무난",
    "묵직",
    "믿음직",
    "비슷",
    "뽀송",
    "산뜻",
    "속상",
    "솔직",
    "시원",
    "쾌적",
    "조용",
    "허술",
    "훌륭",
    "흡족",
)


def compose_hangul(text: Column) -> Column:
    """Compose Hangul jamo into syllables, as in Unicode NFC normalization."""
    jamo_pattern = r"[\x{1100}-\x{1112}][\x{1161}-\x{1175}][\x{11A8}-\x{11C2}]?"

    def compose_syllable(segment: Column) -> Column:
        initial, vowel, final = (
            F.ascii(F.substring(segment, pos, 1)) for pos in (1, 2, 3)
        )
        index = ((initial - 0x1100) * _VOWELS + vowel - 0x1161) * _FINALS + F.greatest(
            final - 0x11A7, F.lit(0)
        )
        return F.when(
            F.length(segment) > 1, from_code_point(index + _FIRST_SYLLABLE)
        ).otherwise(segment)

    segments = F.regexp_extract_all(text, F.lit(f"(?s){jamo_pattern}|."), 0)
    return F.when(
        text.rlike(jamo_pattern),
        F.array_join(F.transform(segments, compose_syllable), ""),
    ).otherwise(text)


def written_words(text: Column) -> Column:
    """Tokenize into runs of Hangul, Latin letters and digits, also splitting after polite endings with no space."""
    cleaned = F.regexp_replace(compose_hangul(text), f"[{_ZERO_WIDTH}]", "")
    normalized = F.when(
        text.rlike(rf"[\x{{1100}}-\x{{11FF}}{_ZERO_WIDTH}]"), cleaned
    ).otherwise(text)
    spaced = F.regexp_replace(
        normalized, f"[요다](?=[가-힣])(?<={_POLITE_ENDING})", "$0 "
    )
    return F.regexp_extract_all(spaced, F.lit("[가-힣A-Za-z0-9]+"), 0)


def _inflect_stem(stem: str) -> Iterator[str]:
    """Yield the connective and attributive forms of a verb or adjective: 느리 gives 느리고, 느리게, 느린, etc."""
    final = (ord(stem[-1]) - _FIRST_SYLLABLE) % _FINALS

    def replace_final(consonant: int) -> str:
        return stem[:-1] + chr(ord(stem[-1]) - final + consonant)

    yield from (stem + ending for ending in "고게지다던는면")
    if final in (0, _FINAL_RIEUL):
        yield from (
            replace_final(_FINAL_NIEUN),
            replace_final(_FINAL_RIEUL),
            f"{replace_final(_FINAL_NIEUN)}데",
        )
    else:
        yield from (f"{stem}은", f"{stem}을", f"{stem}은데")
    if final == _FINAL_BIEUP:
        yield from (
            replace_final(0) + ending for ending in ("운", "울", "운데", "워", "우면")
        )


_INFLECTED_VERB_FORMS = " ".join(
    form for stem in _VERB_STEMS for form in _inflect_stem(stem)
)


def noun_candidates(word: Column) -> Column:
    """Return all candidate noun parses of a word as an array of structs.

    `stem` is the noun. `preference` is a tie-breaker between candidates and is negative for unlikely ones.
    `may_be_verb` flags candidates that could also be a verb form. Grammar alone cannot disambiguate: 고양이 is "cat",
    but could also be the noun 고양 followed by the subject particle.
    """

    def is_full_match(text: Column, pattern: str) -> Column:
        return text.rlike(rf"\A(?:{pattern})\z")

    def build_candidate(
        is_valid: Column, stem: Column, preference: Column, may_be_verb: Column
    ) -> Column:
        fields = (
            stem.alias("stem"),
            preference.alias("preference"),
            may_be_verb.alias("may_be_verb"),
        )
        return F.when(is_valid & (stem != ""), F.struct(*fields))

    def build_particle_candidate(length: Column) -> Column:
        stem = F.left(word, F.length(word) - length)
        particle = F.right(word, length)
        last_syllable_index = F.ascii(F.right(stem, F.lit(1))) - _FIRST_SYLLABLE
        final = last_syllable_index % _FINALS
        is_non_hangul = last_syllable_index < 0
        is_valid_particle = (
            F.when(
                is_full_match(particle, _PARTICLES_AFTER_CONSONANT),
                is_non_hangul | (final > 0),
            )
            .when(
                is_full_match(particle, _PARTICLES_AFTER_VOWEL),
                is_non_hangul | (final == 0),
            )
            .when(
                is_full_match(particle, _PARTICLES_AFTER_VOWEL_OR_RIEUL),
                is_non_hangul | final.isin(0, _FINAL_RIEUL),
            )
            .otherwise(is_full_match(particle, _INVARIANT_PARTICLES))
        )
        preference = (
            F.when(is_verb, -1)
            .when(is_full_match(particle, _AMBIGUOUS_NOUN_ENDING), 0)
            .otherwise(1 + length)
        )
        return build_candidate(
            is_valid_particle,
            stem,
            preference,
            is_full_match(particle, _AMBIGUOUS_VERB_ENDING),
        )

    def has_verbal_final(syllable: Column) -> Column:
        return ((F.ascii(syllable) - _FIRST_SYLLABLE) % _FINALS).isin(*_VERBAL_FINALS)

    has_verb_ending = word.rlike(rf"(?:{_VERB_ENDING}|{_CONTRACTED_ENDING})\z")
    is_conjugated = has_verb_ending | F.exists(F.split(word, ""), has_verbal_final)
    is_verb = is_conjugated | F.lit(f" {_INFLECTED_VERB_FORMS} ").contains(
        F.concat(F.lit(" "), word, F.lit(" "))
    )
    # A Latin token without a particle is a noun if it looks like a name (AS, V15), and otherwise a foreign word.
    is_unlikely = is_verb | is_full_match(word, "[A-Z]?[a-z]*|[0-9]+")
    bare_candidate = build_candidate(
        ~is_conjugated,
        word,
        F.when(is_unlikely, -1).otherwise(1),
        word.rlike(rf"{_CONNECTIVE_ENDING}\z"),
    )
    root = F.regexp_extract(
        word, rf"\A(.+?)(?:{_PREDICATE}|(?<=.[^아어여겨러타])(?:{_LIGHT_VERB}))\z", 1
    )
    predicate_candidate = build_candidate(
        ~is_full_match(root, r"(.)\1"),
        root,
        F.lit(2 + _MAX_PARTICLE_LENGTH),
        F.lit(False),
    )
    particle_candidates = F.transform(
        F.sequence(F.lit(1), F.lit(_MAX_PARTICLE_LENGTH)), build_particle_candidate
    )
    return F.array_compact(
        F.concat(F.array(bare_candidate, predicate_candidate), particle_candidates)
    )


def is_content_word(stem: Column) -> Column:
    """Check that a stem is not a function word, bound root or standalone particle."""
    return ~stem.rlike(
        rf"\A(?:{'|'.join([*FUNCTION_WORDS, *BOUND_ROOTS, _PARTICLES_AFTER_CONSONANT, _INVARIANT_PARTICLES])})\z"
    )
