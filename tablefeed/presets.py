"""Datasets and the wide vehicle table, as plain data.

The wide table starts from the vehicle view and applies ten bridge arms.
Each arm links a vehicle to configuration ids through a bridge table and
looks the ids up in a configuration relation. The column names and their
order below are the published layout of the wide vehicle table.
"""

from __future__ import annotations

from dataclasses import dataclass

# Datasets a landing area delivers; only the vehicle dataset builds the wide table.
DATASETS = ("vehicle", "equipment", "qualifier", "terms", "attributes")
WIDE_DATASET = "vehicle"
WIDE_TABLE = "FULL_VEHICLE"


@dataclass(frozen=True)
class ArmSpec:
    """One bridge arm of the wide table."""

    bridge: str  # bridge name, as in the link table and the delivered file names
    config_column: str  # wide-table column holding the bridge's config id
    relation: str  # configuration relation the id is looked up in
    code_arm: str | None  # value of ``arm`` when the relation is the shared code table
    attributes: tuple[tuple[str, str], ...]  # (wide-table column, relation column)

    @property
    def list_column(self) -> str:
        """Name of the per-vehicle id list column: ``VehicleToBedConfig`` -> ``bedconfig_ids``."""
        return self.bridge[len("VehicleTo"):].lower() + "_ids"


# Root columns of the wide table, in order: (wide-table column, vehicle view column).
ROOT_COLUMNS = (
    ("VEHICLEID", "vehicle_id"),
    ("BASE_VEHICLE_ID", "base_vehicle_id"),
    ("SUB_MODEL_ID", "sub_model_id"),
    ("REGION_ID", "region_id"),
    ("MAKE_ID", "make_id"),
    ("MODEL_ID", "model_id"),
    ("YEAR_ID", "year_id"),
    ("MAKE", "make"),
    ("MODEL", "model"),
    ("YEAR", "year"),
    ("SUB_MODEL", "sub_model"),
    ("REGION", "region"),
)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    """Attributes whose wide-table name is the relation column upper-cased."""
    return tuple((n.upper(), n) for n in names)


# The ten arms in wide-table order.
ARMS = (
    ArmSpec("VehicleToBedConfig", "BEDCONFIGID", "bed_configs", None,
            _same("bed_length_id", "bed_type_id", "bed_length", "bed_type")),
    ArmSpec("VehicleToBodyStyleConfig", "BODYSTYLECONFIGID", "body_style_configs", None,
            _same("body_num_doors_id", "body_type_id", "body_num_doors", "body_type")),
    ArmSpec("VehicleToDriveType", "DRIVETYPEID", "code_configs", "drive",
            (("DRIVE_TYPE", "code"),)),
    ArmSpec("VehicleToMfrBodyCode", "MFRBODYCODEID", "code_configs", "mfr_body_code",
            (("MFR_BODY_CODE", "code"),)),
    ArmSpec("VehicleToWheelBase", "WHEELBASEID", "code_configs", "wheel_base",
            (("WHEEL_BASE", "code"), ("WHEEL_BASE_METRIC", "metric"))),
    ArmSpec("VehicleToBrakeConfig", "BRAKECONFIGID", "brake_configs", None,
            _same("front_brake_type_id", "rear_brake_type_id", "brake_system_id", "brake_abs_id",
                  "front_brake_type", "rear_brake_type", "brake_system", "brake_abs")),
    ArmSpec("VehicleToEngineConfig", "ENGINECONFIGID", "engine_configs", None,
            _same("engine_base_id", "engine_designation_id", "engine_vin_id", "valves_id",
                  "fuel_delivery_config_id", "aspiration_id", "cylinder_head_type_id", "fuel_type_id",
                  "ignition_system_type_id", "engine_mfr_id", "engine_version_id", "power_output_id",
                  "engine_liter", "engine_cc", "engine_cid", "engine_cylinders", "engine_block_type",
                  "engine_bore_in", "engine_bore_metric", "engine_stroke_in", "engine_stroke_metric",
                  "engine_designation", "engine_vin", "valves", "horse_power", "kilowatt_power",
                  "fuel_delivery_type", "fuel_delivery_sub_type", "fuel_system_control_type",
                  "fuel_system_design", "aspiration", "cylinder_head_type", "fuel_type",
                  "ignition_system_type", "engine_mfr", "engine_version")),
    ArmSpec("VehicleToSpringTypeConfig", "SPRINGTYPECONFIGID", "spring_configs", None,
            _same("front_spring_type_id", "rear_spring_type_id", "front_spring_type", "rear_spring_type")),
    ArmSpec("VehicleToSteeringConfig", "STEERINGCONFIGID", "code_configs", "steering",
            (("STEERING_TYPE_ID", "type_id"), ("STEERING_TYPE", "code"))),
    ArmSpec("VehicleToTransmission", "TRANSMISSIONID", "transmissions", None,
            _same("transmission_base_id", "transmission_type_id", "transmission_control_type_id",
                  "transmission_num_speeds_id", "transmission_mfr_code_id", "transmission_elec_controlled_id",
                  "transmission_mfr_id", "transmission_type", "transmission_control_type",
                  "transmission_num_speeds", "transmission_mfr_code", "transmission_elec_controlled",
                  "transmission_mfr")),
)

ARMS_BY_BRIDGE = {a.bridge: a for a in ARMS}
RELATIONS = ("bed_configs", "body_style_configs", "brake_configs", "engine_configs",
             "spring_configs", "transmissions", "code_configs")


def wide_columns(arms: tuple[ArmSpec, ...] = ARMS) -> list[str]:
    """Column order of the wide table: the root columns, then each arm's config
    id and attributes, except that the bed and body-style ids both precede the
    bed attributes."""
    cols = [c for c, _ in ROOT_COLUMNS]
    names = [a.bridge for a in arms]
    rest = list(arms)
    if names[:2] == ["VehicleToBedConfig", "VehicleToBodyStyleConfig"]:
        bed, body = arms[0], arms[1]
        cols += [bed.config_column, body.config_column]
        cols += [c for c, _ in bed.attributes] + [c for c, _ in body.attributes]
        rest = list(arms[2:])
    for a in rest:
        cols += [a.config_column] + [c for c, _ in a.attributes]
    return cols


FULL_VEHICLE_COLUMNS = wide_columns()


def arm(bridge: str) -> ArmSpec:
    return ARMS_BY_BRIDGE[bridge]
