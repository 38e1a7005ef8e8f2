"""Fixed vocularies the curation and download rules are defined by.

Every list here is data, not logic: operators accept overrides, and these are
the defaults that make results comparable with existing catalogues.
"""

from __future__ import annotations

# Final download statuses that a catalogue row may carry.
SUCCEEDED = "SUCCEEDED"
FAILED_SERVER_UNRESPONSIVE = "FAILED_SERVER_UNRESPONSIVE"
FAILED_LOGIN_REQUIRED = "FAILED_LOGIN_REQUIRED"
FAILED_TOO_LARGE = "FAILED_TOO_LARGE"
FINAL_STATUSES = (SUCCEEDED, FAILED_SERVER_UNRESPONSIVE, FAILED_LOGIN_REQUIRED, FAILED_TOO_LARGE)

# Transient statuses, used only while a run is in progress.
SKIPPED = "SKIPPED"
RESUMABLE = "RESUMABLE"
UNKNOWN = "UNKNOWN"
TRANSIENT_STATUSES = (SKIPPED, RESUMABLE, UNKNOWN)

# Every status in the order status reports list them.
ALL_STATUSES = (
    SUCCEEDED,
    FAILED_SERVER_UNRESPONSIVE,
    FAILED_LOGIN_REQUIRED,
    FAILED_TOO_LARGE,
    SKIPPED,
    UNKNOWN,
    RESUMABLE,
)

# Person roles.
ROLE_UPLOADER = "UPLOADER"
ROLE_AUTHOR = "AUTHOR"
ROLE_OWNER = "OWNER"
ROLE_OTHER = "OTHER"
ROLE_UNKNOWN = "UNKNOWN"

# Download methods.
METHOD_API = "API-CALL"
METHOD_SCRAPING = "SCRAPING"

# Asset classes assigned by suffix.
ANALYSIS_DATA = "analysis_data"
PRIMARY_DATA = "primary_data"
ADDITIONAL_DATA = "additional_data"

# Suffixes of QDA project files (analysis data), lower case with the dot.
ANALYSIS_SUFFIXES = (
    ".qdpx", ".qdc", ".mqda", ".mx24", ".mx24bac", ".mx22", ".mx20", ".mx18", ".mx12",
    ".mx11", ".mx5", ".mx4", ".m2k", ".mqbac", ".mqtc", ".mqex", ".mqmtr", ".mex24",
    ".mc24", ".mex22", ".nvp", ".nvpx", ".atlasproj", ".hpr7", ".ppj", ".pprj", ".qlt",
    ".f4p", ".qpd",
)

# Suffixes of primary research material (documents, media, tables, bundles).
PRIMARY_SUFFIXES = (
    ".pdf", ".doc", ".docx", ".txt", ".rtf", ".jpg", ".jpeg", ".png", ".gif", ".bmp",
    ".tiff", ".mp3", ".wav", ".m4a", ".ogg", ".flac", ".mp4", ".avi", ".mov", ".mkv",
    ".wmv", ".csv", ".xlsx", ".xls", ".tsv", ".tab", ".ods", ".zip",
)

# Default blocked suffixes: clearly non-qualitative scientific formats.
BLOCKED_SUFFIXES = (
    ".fits", ".fts", ".fit", ".hdf5", ".h5", ".hdf", ".nc", ".nc4", ".cdf", ".nex",
    ".nxs", ".pdb", ".mol", ".mol2", ".sdf", ".cif", ".mmcif", ".xyz", ".cube",
    ".fasta", ".fa", ".fq", ".fastq", ".bam", ".sam", ".cram", ".vcf", ".bcf", ".bed",
    ".gff", ".gtf", ".nwk", ".newick", ".shp", ".shx", ".dbf", ".gpkg", ".geojson",
    ".kml", ".kmz", ".las", ".laz", ".dem", ".stl", ".vtk", ".vtu", ".vtp", ".msh",
    ".inp", ".npy", ".npz", ".mat", ".parquet", ".feather", ".arrow", ".pkl", ".pickle",
    ".dill", ".nd2", ".czi", ".svs", ".dm3", ".dm4", ".mzml", ".mzxml", ".spc",
    ".rodhypix", ".pae", ".dssp", ".swc", ".glb", ".conllu",
)

# Coarse file types given to untyped assets from their URL extension.
COARSE_TYPES = {
    "qdpx": "qdpx",
    "qdp": "qdp",
    "zip": "archive",
    "tar": "archive",
    "gz": "archive",
    "tgz": "archive",
    "pdf": "document",
    "docx": "document",
    "doc": "document",
}

# Relevance terms found in normalised text, with their weights (positive terms).
POSITIVE_TERMS = {
    "nvivo": 10,
    "atlas ti": 10,
    "maxqda": 10,
    "dedoose": 10,
    "refi qda": 10,
    "interview transcript": 10,
    "focus group transcript": 10,
    "thematic analysis": 8,
    "grounded theory": 8,
    "qualitative coding": 8,
    "in depth interview": 7,
    "discourse analysis": 6,
    "narrative analysis": 6,
    "semi structured": 6,
    "participant observation": 6,
    "codebook": 6,
    "coding framework": 5,
    "coded data": 5,
    "interview": 5,
    "focus group": 5,
    "ethnograph": 5,
    "field notes": 5,
    "qualitative": 4,
    "transcript": 4,
    "oral history": 4,
    "phenomenolog": 3,
    "mixed methods": 3,
    "case study": 2,
    "action research": 2,
}

# Relevance terms found in normalised text, with their weights (negative terms).
NEGATIVE_TERMS = {
    "genome": -8,
    "genomic": -8,
    "nucleotide": -8,
    "gene expression": -8,
    "molecular dynamics": -8,
    "particle physics": -8,
    "astrophys": -8,
    "mass spectrometry": -8,
    "spectroscop": -6,
    "crystallograph": -6,
    "phylogenet": -6,
    "remote sensing": -6,
    "climate model": -6,
    "x ray diffraction": -6,
    "electron microscop": -6,
    "fluid dynamics": -6,
    "dna sequenc": -6,
    "rna sequenc": -6,
    "protein": -6,
    "geospatial": -5,
    "atmospheric": -5,
    "seismic": -6,
    "finite element": -5,
    "chemical compound": -5,
    "quantum": -6,
    "neural network": -4,
    "machine learning": -3,
    "simulation": -3,
}

# ISO 639-3 language codes and their BCP 47 forms (case-sensitive keys).
LANGUAGE_CODES = {
    "eng": "en", "spa": "es", "deu": "de", "por": "pt", "fra": "fr", "ita": "it",
    "ind": "id", "cat": "ca", "nld": "nl", "ces": "cs", "ukr": "uk", "pol": "pl",
    "slv": "sl", "rus": "ru", "fin": "fi", "swe": "sv", "dan": "da", "ron": "ro",
    "ell": "el", "tur": "tr", "jpn": "ja", "ara": "ar", "lav": "lv", "hrv": "hr",
    "ben": "bn", "glg": "gl", "zho": "zh", "slk": "sk", "bul": "bg", "nor": "no",
    "nob": "nb", "lit": "lt", "kor": "ko", "tha": "th", "lat": "la", "hun": "hu",
    "hin": "hi", "fas": "fa", "vie": "vi", "heb": "he", "cmn": "zh", "uzb": "uz",
    "urd": "ur", "tir": "ti", "oci": "oc", "kan": "kn", "hau": "ha", "fil": "fil",
    "bre": "br", "bos": "bs", "bod": "bo", "est": "et", "gle": "ga", "zul": "zu",
    "xho": "xh", "tel": "te", "swa": "sw", "swh": "sw", "srp": "sr", "sot": "st",
    "snd": "sd", "nya": "ny", "kir": "ky", "kat": "ka", "jav": "jv", "isl": "is",
    "guj": "gu", "eus": "eu", "epo": "eo", "cym": "cy", "bel": "be", "aze": "az",
    "asm": "as", "amh": "am", "yor": "yo", "tsn": "tn", "mya": "my", "mal": "ml",
    "lug": "lg", "ltz": "lb", "kaz": "kk", "arb": "ar", "enc": "en",
}

# Substrings of a download error that mean the server refused access.
ACCESS_MARKERS = (
    "403", "401", "400", "404", "Forbidden", "Unauthorized", "Bad Request", "Not Found",
    "login page",
)

# Substrings of a download error that mean a transient network failure.
TRANSIENT_MARKERS = (
    "name resolution", "timed out", "ConnectError", "RemoteProtocolError",
    "Server disconnected",
)

# Error text recorded when a server answers a file request with an HTML page.
HTML_LOGIN_ERROR = "Received HTML login page instead of file"

# Largest declared size of a single archive member that may be unpacked (500 MiB).
MAX_MEMBER_BYTES = 500 * 1024 * 1024
