from tests.llm.corpora import corpus

__all__ = ["corpus"]
