from tests.support.fixtures import awkward_folder, eager_splitting, folder, spark

__all__ = ["awkward_folder", "eager_splitting", "folder", "spark"]
