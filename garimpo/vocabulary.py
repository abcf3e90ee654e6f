"""Default keyword lists and labels for the cleaning and enrichment rules."""

# A title matches a data role if it contains one of these terms (exact, case-sensitive match).
ROLE_TERMS = (
    "Engenheiro de Dados",
    "Engenharia de Dados",
    "Analista de Dados",
    "Analista de Engenharia de Dados",
    "Cientista de Dados",
    "Data Scientist",
    "Data Analyst",
    "Data Engineer",
    "engenharia de dados",
    "bolsista",
    "estagio",
    "estagiario",
    "pesquisador de dados",
    "data developer",
    "engenheiro(a) de dados",
    "engenheiro big data",
    "analista big data",
    "cientista big data",
    "engenheiro de machine learning",
    "machine learning engineer",
    "estagiario de dados",
    "analista de business intelligence",
    "bi analyst",
    "analista de bi",
    "engenheiro de inteligencia artificial",
    "engenheiro de aprendizado de maquina",
    "inteligencia de dados",
    "desenvolvedor de dados",
    "engenheiro de dados sênior",
    "engenheiro de dados pleno",
    "engenheiro de dados jr",
    "engenheiro de dados junior",
    "especialista em dados",
    "consultor de dados",
    "data consultant",
    "coordenador de dados",
    "gerente de dados",
    "gestor de dados",
    "engenheiro de armazenamento de dados",
    "engenheiro de banco de dados",
    "arquiteto de dados",
    "administrador de dados",
    "analista de qualidade de dados",
    "analista de sistemas de dados",
)

# Skills to extract from descriptions. Multi-word skills are written in camelCase.
SKILLS = (
    "python",
    "sql",
    "machineLearning",
    "bigData",
    "powerBi",
    "tableau",
    "spark",
    "aws",
    "gcp",
    "azure",
    "hadoop",
    "kafka",
    "dataWarehouse",
    "etl",
    "dataVisualization",
    "statistics",
    "dataMining",
    "dataEngineering",
    "dataAnalysis",
    "businessIntelligence",
    "deepLearning",
    "docker",
    "kubernetes",
)

# Contract types and the substrings that indicate them. The first match takes precedence.
CONTRACT_TYPES = {
    "CLT": ("clt", "profissional"),
    "PJ": ("pessoa juridica", "pj"),
    "ESTÁGIO": ("estagio",),
}

# Seniority levels and the title keywords that indicate them. The first match takes precedence.
SENIORITY_KEYWORDS = {
    "Estagio": ("estagio", "estagiario"),
    "Junior/Trainee": ("junior", "jr", "trainee"),
    "Pleno": ("pleno", "pl"),
    "Senior": ("senior", "sr"),
}

# Seniority tokens and stopwords in job titles.
TITLE_LEVELS = (
    *(word for words in SENIORITY_KEYWORDS.values() for word in words),
    *(
        "estagiaria",
        "intern",
        "i",
        "ii",
        "iii",
        "iv",
        "lider",
        "lead",
        "principal",
        "staff",
    ),
)
TITLE_STOPWORDS = (
    "vaga",
    "pessoa",
    "de",
    "da",
    "do",
    "das",
    "dos",
    "em",
    "e",
    "para",
    "of",
    "and",
)

# Canonical title terms and their English, feminine or abbreviated synonyms. Phrases come first.
TITLE_SYNONYMS = {
    "bi": ("business intelligence", "inteligencia de negocios"),
    "ml": ("machine learning", "aprendizado de maquina"),
    "ia": ("inteligencia artificial", "artificial intelligence", "ai"),
    "bigdata": ("big data",),
    "database": ("banco de dados", "bancos de dados"),
    "dados": ("data",),
    "administrador": ("administradora", "administrator"),
    "analista": ("analyst", "analise"),
    "arquiteto": ("arquiteta", "architect", "arquitetura"),
    "assistente": ("assistant",),
    "cientista": ("scientist", "ciencia", "science"),
    "consultor": ("consultora", "consultant"),
    "coordenador": ("coordenadora", "coordinator"),
    "desenvolvedor": ("desenvolvedora", "developer", "programador", "programadora"),
    "engenheiro": ("engenheira", "engineer", "eng", "engenharia", "engineering"),
    "especialista": ("specialist",),
    "estatistico": ("estatistica", "statistician"),
    "gerente": ("gestor", "gestora", "manager"),
    "pesquisador": ("pesquisadora", "researcher"),
    "qualidade": ("quality",),
    "redes": ("rede", "network"),
    "sistemas": ("systems",),
    "suporte": ("support",),
    "tecnico": ("tecnica", "technician"),
}

# Legal entity suffixes to ignore when matching employer names.
LEGAL_FORMS = ("LTDA", "SA", "ME")

# Fill values used in the silver layer.
DEFAULT_SENIORITY = "Pleno"
UNKNOWN_BENEFITS = "Não informado"
REMOTE_LOCATION = "100% Home Office"

# Work mode labels used in the gold layer.
HOME_OFFICE = "Home Office"
HYBRID = "Híbrido"
ON_SITE = "Presencial"
