-- Canonical DOI, BCP 47 language and leading year of every project.
SELECT id AS project_id,
       CASE WHEN doi LIKE 'http://doi.org/%' THEN 'https://doi.org/' || substr(doi, 16)
            WHEN doi LIKE '10.%' THEN 'https://doi.org/' || doi ELSE doi END AS doi,
       coalesce(MAP {'eng': 'en', 'spa': 'es', 'deu': 'de', 'por': 'pt', 'fra': 'fr', 'ita': 'it', 'ind': 'id', 'cat': 'ca', 'nld': 'nl', 'ces': 'cs', 'ukr': 'uk', 'pol': 'pl', 'slv': 'sl', 'rus': 'ru', 'fin': 'fi', 'swe': 'sv', 'dan': 'da', 'ron': 'ro', 'ell': 'el', 'tur': 'tr', 'jpn': 'ja', 'ara': 'ar', 'lav': 'lv', 'hrv': 'hr', 'ben': 'bn', 'glg': 'gl', 'zho': 'zh', 'slk': 'sk', 'bul': 'bg', 'nor': 'no', 'nob': 'nb', 'lit': 'lt', 'kor': 'ko', 'tha': 'th', 'lat': 'la', 'hun': 'hu', 'hin': 'hi', 'fas': 'fa', 'vie': 'vi', 'heb': 'he', 'cmn': 'zh', 'uzb': 'uz', 'urd': 'ur', 'tir': 'ti', 'oci': 'oc', 'kan': 'kn', 'hau': 'ha', 'fil': 'fil', 'bre': 'br', 'bos': 'bs', 'bod': 'bo', 'est': 'et', 'gle': 'ga', 'zul': 'zu', 'xho': 'xh', 'tel': 'te', 'swa': 'sw', 'swh': 'sw', 'srp': 'sr', 'sot': 'st', 'snd': 'sd', 'nya': 'ny', 'kir': 'ky', 'kat': 'ka', 'jav': 'jv', 'isl': 'is', 'guj': 'gu', 'eus': 'eu', 'epo': 'eo', 'cym': 'cy', 'bel': 'be', 'aze': 'az', 'asm': 'as', 'amh': 'am', 'yor': 'yo', 'tsn': 'tn', 'mya': 'my', 'mal': 'ml', 'lug': 'lg', 'ltz': 'lb', 'kaz': 'kk', 'arb': 'ar', 'enc': 'en'}[language], language) AS language,
       CASE WHEN regexp_matches(substr(upload_date, 1, 4), '^[0-9]{4}$') THEN substr(upload_date, 1, 4)::INT END AS year
FROM catalog_projects
