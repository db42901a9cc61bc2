"""Site profile: endpoints, page labels and sentinel values of the court directory.

These values must equal what the site serves; they are data for the operators, not logic.
"""

# Endpoints as they appear in the response log and the request queue.
REGISTRY = "api/v1/localidades/estados/35/municipios"
HIERARCHY = "QuemSomos/QuemSomos/RegioesAdministrativasJudiciarias"
MUNICIPALITY_SEARCH = "AutoComplete/ListarMunicipios"
BUILDING_SEARCH = "AutoComplete/ListarImoveis"
SECTOR_SEARCH = "AutoComplete/ListarSetores"
MUNICIPALITY_PAGE = "ListaTelefonica/RetornarResultadoBusca?tipo=1"
BUILDING_LIST_PAGE = "ListaTelefonica/RetornarResultadoBusca?tipo=2"
SECTOR_PAGE = "ListaTelefonica/RetornarResultadoBusca?tipo=3"
BUILDING_PAGE = "ListaTelefonica/ObterImovel"
SECTORS_OF_BUILDING = "ListaTelefonica/ObterSetoresPorImovel"

AUTOCOMPLETE_ENDPOINTS = (MUNICIPALITY_SEARCH, BUILDING_SEARCH, SECTOR_SEARCH)

# Endpoints fetched with GET; every other endpoint takes a JSON POST body.
GET_ENDPOINTS = (REGISTRY, HIERARCHY)

# Endpoints whose key is a numeric id: two by name, and every "RetornarResultadoBusca?tipo=N".
ID_ENDPOINTS = (BUILDING_PAGE, SECTORS_OF_BUILDING)
ID_ENDPOINT_PREFIX = "ListaTelefonica/RetornarResultadoBusca?tipo="

# Most names that one answer of the site's searches holds.
MAX_HITS = 10

# Shortest search term the municipality autocomplete accepts.
MIN_SEARCH_TERM = 3

# Autocomplete answer meaning "no hits": the JSON string below.
EMPTY_HITS = '"listaVazia"'

# Building page: label shown in the page -> column name, in output order.
BUILDING_LABELS = (
    ("Endereço", "endereco"),
    ("Telefone", "telefone"),
    ("Fax", "fax"),
    ("E-mail", "email"),
    ("Circunscrição Judiciária", "cj"),
    ("Número de Varas Instaladas", "num_varas"),
    ("Entrância", "entrancia"),
    ("Comarca", "comarca_tjsp"),
    ("Distância da Capital", "dist_capital"),
    ("Tensão Elétrica", "tensao_eletrica"),
)

# Sector page: label -> column name; "Dados Gerais" reads the whole definition, the others its first span.
SECTOR_LABELS = (
    ("Dados Gerais", "dados_gerais"),
    ("Telefone Principal", "telefone"),
    ("Fax", "fax"),
    ("Email Setor", "email"),
)
SECTOR_WHOLE_TEXT_LABELS = ("Dados Gerais",)

# Sentinels the site and the extractors use for missing values.
CAPITAL = "Capital"
NO_NAME = "Sem nome"
NOT_INFORMED = "Não Informado"
NOT_FOUND = "Não Encontrado"

# Building fields that must all be NOT_INFORMED (with an empty name) for a placeholder page.
BUILDING_PLACEHOLDER_FIELDS = ("telefone", "fax", "email", "cj", "entrancia", "comarca_tjsp",
                               "dist_capital", "tensao_eletrica")
# Sector fields that must all be NOT_FOUND (with the NO_NAME title) for a placeholder page.
SECTOR_PLACEHOLDER_FIELDS = ("dados_gerais", "telefone", "fax", "email", "codigo_imovel")

# Municipality page heading: prefix and the two phrases separating municipality from district.
HEADING_PREFIX = "Município "
HEADING_MEMBER_PHRASE = "está jurisdicionado à Comarca"
HEADING_SEAT_PHRASE = "da Comarca"

# Correction sets kept in the corrections table.
SET_REGISTRY = "registry"
SET_MUNICIPALITY = "municipality"
SET_REGION = "region"
SET_CIRCUIT = "circuit"
SET_DISTRICT = "district"
SET_MATCH_KEY = "match_key"

# Apostrophe-like characters deleted from match keys: right single quote, acute accent, apostrophe.
MATCH_KEY_DROPPED = "’´'"

# Responses younger than this are fresh and are not fetched again.
DEFAULT_MAX_AGE_DAYS = 3
