"""Nearest-neighbour search on any table of high-dimensional vectors."""

from pyspark.sql import DataFrame

from holdshort.operators.hashed_neighbors import HashedNeighbors
from holdshort.operators.neighbors import explode_neighbors
from holdshort.sources.versions import Version, VersionedFolder


def find_similar_rows(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    output_folder: str,
    search: HashedNeighbors,
    id_column: str = "id",
    vector_column: str = "vector",
) -> Version:
    """Write each query's ranked `neighbors` and the `recall` measured as hash tables were added."""
    result = search.join(queries_df, candidates_df, id_column, id_column, vector_column)
    with VersionedFolder(queries_df.sparkSession, output_folder).publish() as version:
        pairs_df = explode_neighbors(result.neighbors, [id_column], id_column)
        version.write_all({"neighbors": pairs_df, "recall": result.report})
    return version
