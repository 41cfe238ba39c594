"""Save trained models alongside a job's other outputs and load them for scoring."""

from pyspark.ml import PipelineModel

from foliomill.sources.tables import Outputs


def save_model(outputs: Outputs, name: str, model: PipelineModel) -> None:
    """Publish the model as the next version under ``name``."""
    versions = outputs.versions(name)
    folder = versions.next_folder()
    model.save(str(folder))
    versions.commit(folder)


def load_model(outputs: Outputs, name: str) -> PipelineModel:
    """Load the latest model version published under ``name``."""
    return PipelineModel.load(str(outputs.versions(name).require_current().folder))
